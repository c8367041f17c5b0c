"""Reference SQL, written for DuckDB over the input tables registered as views
under their own names (``sales_raw``, ``sales_export``, ...).

Each constant states independently what one job returns, so tests can compare
the Spark job with it.  The shared pieces (missing tokens, number parsing,
labels, dates) are spelled out once as small SQL-text builders.
"""

from __future__ import annotations

from salesforge.schema import EMAIL_SENTINEL, NA_TOKENS, RAW_COLUMNS

_WS = r"[ \t\n\x0B\f\r]"
_NUMBER = rf"^{_WS}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WS}*$"
# Unicode white space (the White_Space property).
_UWS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DATE = (
    r"^(?:\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{2}:\d{2}:\d{2})?"
    r"|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4})$"
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in NA_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    v = f"TRY_CAST(regexp_extract({c}, {_q(_NUMBER)}, 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, {_q(_NUMBER)}) AND isfinite({v}) THEN {v} END)"


def _quantity(c: str) -> str:
    return f"COALESCE(TRY_CAST(trunc({_num(c)}) AS BIGINT), 0)"


def _price(c: str) -> str:
    return f"COALESCE({_num(c)}, 0.0)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, {_q('^' + _UWS + '+|' + _UWS + '+$')}, '', 'g')"


def _label(c: str, missing: str = "unknown") -> str:
    src = f"COALESCE({c}, {_q(missing)})"
    body = f"regexp_replace({_strip(f'lower({src})')}, {_q('[^a-z0-9' + _UWS[1:-1] + ']')}, '', 'g')"
    return f"(CASE WHEN {src} IS NULL OR {body} = '' THEN 'unknown' ELSE {body} END)"


def _region(c: str, legacy: bool = False) -> str:
    src = f"COALESCE({c}, 'nan')" if legacy else c
    s = _strip(f"lower({src})")
    return (
        f"(CASE WHEN {s} IS NULL OR contains({s}, chr(10)) THEN 'unknown' "
        f"WHEN left({s}, 1) = 'n' THEN 'north' WHEN left({s}, 1) = 's' THEN 'south' "
        f"WHEN left({s}, 1) = 'e' THEN 'east' WHEN left({s}, 1) = 'w' THEN 'west' "
        f"ELSE 'unknown' END)"
    )


def _date(c: str) -> str:
    parts = f"string_split_regex({c}, '[-/ T:]')"

    def p(i: int) -> str:
        return f"TRY_CAST({parts}[{i}] AS INTEGER)"

    mf = f"regexp_matches({c}, '^\\d{{1,2}}/')"
    y = f"(CASE WHEN {mf} THEN {p(3)} ELSE {p(1)} END)"
    m = f"(CASE WHEN {mf} THEN {p(1)} ELSE {p(2)} END)"
    d = f"(CASE WHEN {mf} THEN {p(2)} ELSE {p(3)} END)"
    hh, mi, ss = (f"COALESCE({p(i)}, 0)" for i in (4, 5, 6))
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {hh}, {mi}, {ss})"
    return (
        f"(CASE WHEN regexp_matches({c}, {_q(_DATE)}) AND {hh} < 24 AND {mi} < 60 AND {ss} < 60 "
        f"AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
        f"THEN TRY_CAST({text} AS TIMESTAMP) END)"
    )


def _month(ts: str, missing: str = "unknown") -> str:
    return f"COALESCE(strftime({ts}, '%Y-%m'), {_q(missing)})"


NA_TOKEN_NULLS_SQL = "SELECT " + ", ".join(
    f"{_nulled(c)} AS {c}" for c in RAW_COLUMNS
) + " FROM sales_raw"

_N = f"({NA_TOKEN_NULLS_SQL}) AS n"

COERCE_QUANTITY_SQL = f"SELECT quantity AS quantity_raw, {_quantity('quantity')} AS quantity FROM {_N}"
COERCE_UNIT_PRICE_SQL = f"SELECT unit_price AS unit_price_raw, {_price('unit_price')} AS unit_price FROM {_N}"
DISCOUNT_CLIP_SQL = (
    "SELECT discount_percent AS discount_percent_raw, "
    f"least(greatest(COALESCE({_num('discount_percent')}, 0.0), 0.0), 1.0) AS discount_percent FROM {_N}"
)
STANDARDIZE_REGION_SQL = f"SELECT region AS region_raw, {_region('region')} AS region FROM {_N}"
NORMALIZE_CATEGORY_SQL = f"SELECT category AS category_raw, {_label('category')} AS category FROM {_N}"
NORMALIZE_PRODUCT_SQL = (
    f"SELECT product_name AS product_name_raw, {_label('product_name')} AS product_name FROM {_N}"
)
PARSE_SALE_DATE_SQL = f"SELECT sale_date AS sale_date_raw, {_date('sale_date')} AS sale_date FROM {_N}"
DERIVE_MONTH_SQL = (
    f"SELECT sale_date_raw, sale_date, {_month('sale_date')} AS month FROM "
    f"(SELECT sale_date AS sale_date_raw, {_date('sale_date')} AS sale_date FROM {_N}) AS t"
)
FILL_EMAIL_SQL = (
    f"SELECT customer_email AS customer_email_raw, COALESCE(customer_email, {_q(EMAIL_SENTINEL)}) "
    f"AS customer_email FROM {_N}"
)

_OTHER = [c for c in RAW_COLUMNS if c != "discount_percent"]


def _discount_filter(keep_null: bool) -> str:
    d = _num("discount_percent")
    cond = f"({d} IS NULL OR {d} BETWEEN 0 AND 1)" if keep_null else f"{d} BETWEEN 0 AND 1"
    cols = ", ".join(c if c != "discount_percent" else f"{d} AS discount_percent" for c in RAW_COLUMNS)
    return f"SELECT {cols} FROM {_N} WHERE {cond}"


DISCOUNT_FILTER_DROP_SQL = _discount_filter(False)
DISCOUNT_FILTER_KEEP_NULL_SQL = _discount_filter(True)

DERIVE_REVENUE_SQL = (
    "SELECT quantity, unit_price, discount_percent, "
    "CAST(quantity AS DOUBLE) * unit_price * (1.0 - discount_percent) AS revenue FROM ("
    f"SELECT {_quantity('quantity')} AS quantity, {_price('unit_price')} AS unit_price, "
    f"{_num('discount_percent')} AS discount_percent FROM {_N} "
    f"WHERE {_num('discount_percent')} BETWEEN 0 AND 1) AS t"
)


def cleaned_sql(policy: str = "drop", legacy: bool = False, source: str = "sales_raw", typed: bool = False) -> str:
    text_cols = [c for c in RAW_COLUMNS if not (typed and c in ("unit_price", "discount_percent"))]
    nulled = ", ".join(
        f"{_nulled(c)} AS {c}" if c in text_cols else c for c in RAW_COLUMNS
    )
    if typed:
        price = "(CASE WHEN isfinite(unit_price) THEN unit_price ELSE 0.0 END)"
        d = "(CASE WHEN isfinite(discount_percent) THEN discount_percent END)"
    else:
        price = _price("unit_price")
        d = _num("discount_percent")
    if policy == "drop":
        disc, cond = d, f"{d} BETWEEN 0 AND 1"
    elif policy == "keep_null":
        disc, cond = d, f"({d} IS NULL OR {d} BETWEEN 0 AND 1)"
    else:
        disc, cond = f"least(greatest(COALESCE({d}, 0.0), 0.0), 1.0)", "TRUE"
    missing_label = "nan" if legacy else "unknown"
    label_src = (lambda c: f"COALESCE({c}, 'nan')") if legacy else (lambda c: c)
    staged = (
        f"SELECT order_id, {_label(label_src('product_name'), missing_label)} AS product_name, "
        f"{_label(label_src('category'), missing_label)} AS category, "
        f"{_quantity('quantity')} AS quantity, {price} AS unit_price, {disc} AS discount_percent, "
        f"{_region('region', legacy)} AS region, {_date('sale_date')} AS sale_date, "
        f"COALESCE(customer_email, {_q(EMAIL_SENTINEL)}) AS customer_email "
        f"FROM (SELECT {nulled} FROM {source}) AS n WHERE {cond}"
    )
    return (
        "SELECT order_id, product_name, category, quantity, unit_price, discount_percent, region, "
        f"sale_date, customer_email, {_month('sale_date', 'NaT' if legacy else 'unknown')} AS month, "
        "CAST(quantity AS DOUBLE) * unit_price * (1.0 - discount_percent) AS revenue "
        f"FROM ({staged}) AS s"
    )


CLEAN_SALES_SQL = cleaned_sql("drop")
CLEAN_SALES_STREAM_SQL = cleaned_sql("keep_null")
CLEAN_SALES_CLIP_SQL = cleaned_sql("clip")
CLEAN_SALES_LEGACY_NULLS_SQL = cleaned_sql("drop", legacy=True)
CLEAN_TYPED_EXPORT_SQL = cleaned_sql("drop", source="sales_export", typed=True)

_C = f"({CLEAN_SALES_SQL}) AS cleaned"


def exact_sum_sql(c: str, scale: int = 18) -> str:
    # By way of its text a double becomes the decimal that it is written as.
    return f"CAST(SUM(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,{scale}))) AS DOUBLE)"


def mean_sql(c: str) -> str:
    return f"({exact_sum_sql(c, 10)} / NULLIF(COUNT({c}), 0))"


MONTHLY_SALES_SUMMARY_SQL = (
    f"SELECT month, {exact_sum_sql('revenue')} AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_qty, "
    f"{mean_sql('discount_percent')} AS avg_discount FROM {_C} GROUP BY month ORDER BY month"
)
TOP_PRODUCTS_SQL = (
    f"SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS total_units, {exact_sum_sql('revenue')} AS total_revenue "
    f"FROM {_C} GROUP BY product_name ORDER BY total_revenue DESC NULLS LAST, product_name LIMIT 10"
)
REGION_WISE_PERFORMANCE_SQL = (
    f"SELECT region, {exact_sum_sql('revenue')} AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_qty "
    f"FROM {_C} GROUP BY region ORDER BY total_revenue DESC NULLS LAST, region"
)
CATEGORY_DISCOUNT_MAP_SQL = (
    f"SELECT category, {mean_sql('discount_percent')} AS avg_discount FROM {_C} "
    "GROUP BY category ORDER BY avg_discount DESC NULLS LAST, category"
)
ORDER_TOTALS_SQL = (
    f"SELECT order_id, {exact_sum_sql('revenue')} AS order_revenue, COUNT(*) AS line_items FROM {_C} "
    "GROUP BY order_id ORDER BY order_revenue DESC NULLS LAST, order_id NULLS LAST"
)
ANOMALY_RECORDS_SQL = ORDER_TOTALS_SQL + " LIMIT 5"
CATEGORY_SALES_TREND_SQL = (
    f"SELECT month, category, {exact_sum_sql('revenue')} AS total_revenue, "
    f"CAST(SUM(quantity) AS BIGINT) AS total_units FROM {_C} GROUP BY month, category "
    "ORDER BY month, category"
)
CUSTOMER_ORDER_SUMMARY_SQL = (
    f"SELECT customer_email, COUNT(DISTINCT order_id) AS total_orders, {exact_sum_sql('revenue')} AS total_revenue, "
    f"{mean_sql('discount_percent')} AS avg_discount FROM {_C} WHERE customer_email IS NOT NULL "
    "GROUP BY customer_email ORDER BY total_revenue DESC NULLS LAST, customer_email"
)
TOP_CUSTOMERS_SQL = CUSTOMER_ORDER_SUMMARY_SQL + " LIMIT 20"
DISCOUNT_EFFECTIVENESS_SQL = (
    f"SELECT category, {mean_sql('discount_percent')} AS avg_discount, {exact_sum_sql('revenue')} AS total_revenue "
    f"FROM {_C} GROUP BY category ORDER BY total_revenue DESC NULLS LAST, category"
)
LOG_SAFE_REVENUE_SQL = (
    "SELECT month, total_revenue, CASE WHEN total_revenue > 0 THEN total_revenue "
    "WHEN total_revenue IS NOT NULL THEN 1.0 END AS chart_revenue "
    f"FROM ({MONTHLY_SALES_SUMMARY_SQL}) AS m ORDER BY month"
)
SALES_CUBE_SQL = (
    f"SELECT month, region, category, COUNT(*) AS line_count, {exact_sum_sql('revenue')} AS total_revenue, "
    f"CAST(SUM(quantity) AS BIGINT) AS total_qty, {exact_sum_sql('discount_percent', 10)} AS discount_sum, "
    f"COUNT(discount_percent) AS discount_count FROM {_C} GROUP BY month, region, category "
    "ORDER BY month, region, category"
)


def _policy_row(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS policy, COUNT(*) AS row_count, COUNT(revenue) AS revenue_rows, "
        f"{exact_sum_sql('revenue')} AS total_revenue, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_qty "
        f"FROM ({sql}) AS t"
    )


DISCOUNT_POLICY_TOTALS_SQL = " UNION ALL ".join(
    [
        _policy_row("drop", CLEAN_SALES_SQL),
        _policy_row("keep_null", CLEAN_SALES_STREAM_SQL),
        _policy_row("clip", CLEAN_SALES_CLIP_SQL),
    ]
)

_INVALID = {
    "order_id": "FALSE",
    "product_name": f"{_label('product_name')} = 'unknown'",
    "category": f"{_label('category')} = 'unknown'",
    "quantity": f"TRY_CAST(trunc({_num('quantity')}) AS BIGINT) IS NULL",
    "unit_price": f"{_num('unit_price')} IS NULL",
    "discount_percent": f"({_num('discount_percent')} IS NULL OR {_num('discount_percent')} NOT BETWEEN 0 AND 1)",
    "region": f"{_region('region')} = 'unknown'",
    "sale_date": f"{_date('sale_date')} IS NULL",
    "customer_email": "FALSE",
}
CLEANING_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {_INVALID[c]}) AS invalid_count FROM {_N}"
    for c in RAW_COLUMNS
)


def _summary_total(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS summary_name, SUM(total_revenue) AS summary_revenue FROM ({sql}) AS s"


SUMMARY_RECONCILIATION_SQL = (
    "SELECT summary_name, summary_revenue, cleaned_revenue, "
    "abs(summary_revenue - cleaned_revenue) <= abs(cleaned_revenue) * 1e-9 AS agrees FROM ("
    + " UNION ALL ".join(
        [
            _summary_total("monthly_sales_summary", MONTHLY_SALES_SUMMARY_SQL),
            _summary_total("region_wise_performance", REGION_WISE_PERFORMANCE_SQL),
            _summary_total("category_sales_trend", CATEGORY_SALES_TREND_SQL),
            _summary_total("customer_order_summary", CUSTOMER_ORDER_SUMMARY_SQL),
            _summary_total("discount_effectiveness", DISCOUNT_EFFECTIVENESS_SQL),
        ]
    )
    + f") AS s, (SELECT {exact_sum_sql('revenue')} AS cleaned_revenue FROM {_C}) AS c ORDER BY summary_name"
)

MONTH_RANGE_SUMMARY_SQL = (
    f"SELECT month, region, {exact_sum_sql('revenue')} AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_qty, "
    f"COUNT(*) AS line_count FROM {_C} WHERE month BETWEEN '2025-01' AND '2025-12' "
    "GROUP BY month, region ORDER BY month, region"
)

def summary_listing_sql(cleaned_from: str) -> str:
    """Names and row counts of the eight summary tables built over ``cleaned_from``
    (a parenthesised cleaned-rows query with an alias)."""
    return MATERIALIZE_TABLES_SQL.replace(_C, cleaned_from)


MATERIALIZE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql}) AS t"
    for name, sql in [
        ("anomaly_records", ANOMALY_RECORDS_SQL),
        ("category_discount_map", CATEGORY_DISCOUNT_MAP_SQL),
        ("category_sales_trend", CATEGORY_SALES_TREND_SQL),
        ("customer_order_summary", CUSTOMER_ORDER_SUMMARY_SQL),
        ("discount_effectiveness", DISCOUNT_EFFECTIVENESS_SQL),
        ("monthly_sales_summary", MONTHLY_SALES_SUMMARY_SQL),
        ("region_wise_performance", REGION_WISE_PERFORMANCE_SQL),
        ("top_products", TOP_PRODUCTS_SQL),
    ]
)


def _names(header: str) -> str:
    return f"string_split({_strip(f'regexp_replace({header}, {_q(chr(0xFEFF))}, {_q("")})')}, ',')"


_LINE = f"CASE WHEN line_no = 1 THEN regexp_replace(line, {_q('^' + chr(0xFEFF))}, '') ELSE line END"
LINES_TO_RECORDS_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN list_position(h.names, {_q(c)}) > 0 THEN "
        f"string_split({_strip(_LINE)}, ',')[list_position(h.names, {_q(c)})] END AS {c}"
        for c in RAW_COLUMNS
    )
    + " FROM csv_lines AS l LEFT JOIN (SELECT file_name AS hfile, "
    + _names("line")
    + " AS names FROM csv_lines WHERE line_no = 1) AS h ON l.file_name = h.hfile"
)

_TEXT = "try(decode(value))"
_IS_OBJECT = (
    f"COALESCE(CASE WHEN {_TEXT} IS NOT NULL AND json_valid({_TEXT}) "
    f"THEN json_type({_TEXT}) = 'OBJECT' END, FALSE)"
)
CORRUPT_MESSAGE_QUARANTINE_SQL = (
    f'SELECT "partition", "offset", "timestamp", value FROM sales_messages WHERE NOT {_IS_OBJECT}'
)
DECODE_JSON_SQL = (
    'SELECT "partition", "offset", '
    + ", ".join(f"CASE WHEN {_IS_OBJECT} THEN json_extract_string({_TEXT}, {_q("$." + c)}) END AS {c}" for c in RAW_COLUMNS)
    + f" FROM sales_messages WHERE {_IS_OBJECT}"
)
DROP_HEADER_ROWS_SQL = (
    f"SELECT * FROM ({DECODE_JSON_SQL}) AS d WHERE order_id IS DISTINCT FROM 'order_id'"
)

DAILY_SALES_SUMMARY_SQL = (
    "SELECT COALESCE(strftime(sale_date, '%Y-%m-%d'), 'unknown') AS sale_day, "
    "strftime(sale_date, '%a') AS weekday, "
    f"{exact_sum_sql('revenue')} AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_qty, "
    f"COUNT(*) AS line_count FROM {_C} GROUP BY 1, 2 ORDER BY 1"
)

_DATED = (
    f"SELECT \"timestamp\", {_date(_nulled('sale_date'))} AS sale_date FROM ("
    'SELECT "timestamp", '
    + f"CASE WHEN {_IS_OBJECT} THEN json_extract_string({_TEXT}, '$.order_id') END AS order_id, "
    + f"CASE WHEN {_IS_OBJECT} THEN json_extract_string({_TEXT}, '$.sale_date') END AS sale_date "
    + f"FROM sales_messages WHERE {_IS_OBJECT}) AS d WHERE order_id IS DISTINCT FROM 'order_id'"
)
LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT {_month('sale_date')} AS month, COUNT(*) AS message_count, COUNT(delay_days) AS dated_count, "
    "COUNT(*) FILTER (WHERE delay_days > 7) AS late_count, MAX(delay_days) AS max_delay_days FROM ("
    "SELECT sale_date, CAST(floor(epoch_us(\"timestamp\") / 86400000000) AS BIGINT) "
    "- date_diff('day', DATE '1970-01-01', CAST(sale_date AS DATE)) AS delay_days "
    f"FROM ({_DATED}) AS x) AS y GROUP BY 1 ORDER BY 1"
)
REDELIVERY_REPORT_SQL = (
    'SELECT "partition", COUNT(*) AS record_count, COUNT(*) FILTER (WHERE value IS NULL) AS tombstones, '
    "COUNT(DISTINCT value) AS distinct_values, "
    "COUNT(value) - COUNT(DISTINCT value) AS repeated_records "
    'FROM sales_messages GROUP BY "partition" ORDER BY "partition"'
)

_TEXT_LINE = f"regexp_replace(regexp_replace(line, '\\r$', ''), {_q('^' + chr(0xFEFF))}, '')"


def _fields(t: str) -> str:
    unquoted = f"""regexp_replace({t}, '"(?:[^"]|"")*"', '', 'g')"""
    return f"(length({unquoted}) - length(replace({unquoted}, ',', '')) + 1)"


FILE_QUALITY_REPORT_SQL = (
    "SELECT p.file_name, COUNT(*) AS line_count, "
    "COUNT(*) FILTER (WHERE line_no > 1 AND text <> '') AS record_count, "
    f"bool_or(line_no = 1 AND starts_with(line, {_q(chr(0xFEFF))})) AS has_bom, "
    f"COALESCE(max(header = {_q(','.join(RAW_COLUMNS))}), FALSE) AS header_in_usual_order, "
    "COUNT(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines, "
    "COUNT(*) FILTER (WHERE line_no > 1 AND text = '') AS empty_lines, "
    "COUNT(*) FILTER (WHERE line_no > 1 AND text <> '' AND replace(text, ',', '') = '') AS comma_only_lines, "
    f"COUNT(*) FILTER (WHERE line_no > 1 AND text <> '' AND {_fields('text')} < header_fields) AS short_lines, "
    f"COUNT(*) FILTER (WHERE line_no > 1 AND text <> '' AND {_fields('text')} > header_fields) AS long_lines, "
    "COUNT(*) FILTER (WHERE line_no > 1 AND text <> '' AND text = header) AS repeated_header_lines "
    f"FROM (SELECT file_name, line_no, line, {_TEXT_LINE} AS text FROM csv_lines) AS p "
    f"LEFT JOIN (SELECT file_name, {_TEXT_LINE} AS header, {_fields(_TEXT_LINE)} AS header_fields "
    "FROM csv_lines WHERE line_no = 1) AS h ON p.file_name = h.file_name "
    "GROUP BY p.file_name ORDER BY p.file_name"
)

PRODUCT_LABEL_VARIANTS_SQL = (
    f"SELECT {_label('product_name')} AS product_name, product_name AS product_name_raw, "
    f"COUNT(*) AS line_count FROM {_N} GROUP BY 1, 2 "
    "ORDER BY product_name, line_count DESC, product_name_raw NULLS FIRST"
)

ORDER_CONSISTENCY_REPORT_SQL = (
    "SELECT order_id, line_count, COALESCE(min_e <> max_e, FALSE) AS customer_differs, "
    "COALESCE(min_d <> max_d, FALSE) AS date_differs, COALESCE(min_r <> max_r, FALSE) AS region_differs "
    "FROM (SELECT order_id, COUNT(*) AS line_count, min(e) AS min_e, max(e) AS max_e, "
    "min(sale_date) AS min_d, max(sale_date) AS max_d, min(r) AS min_r, max(r) AS max_r FROM ("
    f"SELECT order_id, CAST(sale_date AS DATE) AS sale_date, CASE WHEN customer_email <> {_q(EMAIL_SENTINEL)} "
    f"THEN {_strip('lower(customer_email)')} END AS e, "
    "CASE WHEN region <> 'unknown' THEN region END AS r "
    f"FROM ({CLEAN_SALES_CLIP_SQL}) AS c WHERE order_id IS NOT NULL) AS s GROUP BY order_id) AS o "
    "WHERE min_e <> max_e OR min_d <> max_d OR min_r <> max_r ORDER BY order_id"
)

REGION_SPELLING_REPORT_SQL = (
    f"SELECT region AS region_raw, {_region('region')} AS region, COUNT(*) AS line_count FROM {_N} "
    "GROUP BY 1, 2 ORDER BY region, line_count DESC, region_raw NULLS FIRST"
)
CUSTOMER_EMAIL_VARIANTS_SQL = (
    "SELECT customer_key, email_spelling, spelling_count, line_count FROM ("
    "SELECT customer_key, email_spelling, line_count, "
    "COUNT(*) OVER (PARTITION BY customer_key) AS spelling_count FROM ("
    f"SELECT {_strip('lower(customer_email)')} AS customer_key, customer_email AS email_spelling, "
    f"COUNT(*) AS line_count FROM {_N} WHERE customer_email IS NOT NULL GROUP BY 1, 2) AS g) AS w "
    "WHERE spelling_count > 1 ORDER BY customer_key, line_count DESC, email_spelling"
)

CUSTOMER_COHORTS_SQL = (
    f"WITH c AS (SELECT * FROM {_C} WHERE month <> 'unknown' AND customer_email <> {_q(EMAIL_SENTINEL)}), "
    "f AS (SELECT customer_email, MIN(month) AS cohort_month FROM c GROUP BY 1), "
    "s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1) "
    "SELECT cohort_month, month, ANY_VALUE(cohort_size), COUNT(DISTINCT customer_email), SUM(revenue) "
    "FROM c JOIN f USING (customer_email) JOIN s USING (cohort_month) GROUP BY 1, 2"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH b AS (SELECT DISTINCT order_id, product_name AS p FROM {_C} WHERE order_id IS NOT NULL AND product_name <> 'unknown'), "
    "n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY 1), "
    "t AS (SELECT x.p AS a, y.p AS b, COUNT(*) AS k FROM b AS x JOIN b AS y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2) "
    "SELECT t.a, t.b, k, na.n, nb.n, k * (SELECT COUNT(DISTINCT order_id) FROM b)::DOUBLE / (na.n * nb.n) "
    "FROM t JOIN n AS na ON na.p = t.a JOIN n AS nb ON nb.p = t.b"
)
DISCOUNT_RESPONSE_SQL = (
    "SELECT category, COUNT(*) FILTER (WHERE discount_percent = 0), COUNT(*) FILTER (WHERE discount_percent > 0), "
    "AVG(quantity) FILTER (WHERE discount_percent = 0), AVG(quantity) FILTER (WHERE discount_percent > 0), "
    "CASE WHEN MIN(quantity) < MAX(quantity) AND MIN(discount_percent) < MAX(discount_percent) "
    f"THEN CORR(discount_percent, quantity) END FROM {_C} GROUP BY category"
)
ANOMALOUS_ORDERS_SQL = (
    f"WITH o AS (SELECT *, ln(order_revenue) AS x FROM ({ORDER_TOTALS_SQL}) AS t WHERE order_id IS NOT NULL AND order_revenue >= 0.01), "
    "q AS (SELECT quantile_cont(x, 0.25) AS a, quantile_cont(x, 0.75) AS b FROM o) "
    "SELECT order_id, order_revenue, line_items, exp(a - 1.5 * (b - a)), exp(b + 1.5 * (b - a)) "
    "FROM o, q WHERE x < a - 1.5 * (b - a) OR x > b + 1.5 * (b - a)"
)
