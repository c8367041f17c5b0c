"""Input-quality reports computed in one pass over raw order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions import (
    clip_discount,
    coerce_quantity,
    coerce_unit_price,
    label,
    parse_number,
    strip_unicode,
)
from salesforge.functions.dates import DATE_FORMS, date_in_form
from salesforge.operators.cleaning import (
    clean_sales,
    na_token_nulls,
    revenue,
    with_label,
    with_region,
    with_sale_date,
)
from salesforge.operators.measures import MONEY_SCALE, units
from salesforge.schema import EMAIL_SENTINEL, RAW_COLUMNS, UNKNOWN


def _exact_sum(c):
    dec = c.try_cast(f"decimal(38,{MONEY_SCALE})")
    bad = F.count_if(c.isNotNull() & dec.isNull())
    dec_sum = F.try_sum(dec)
    return F.when(F.count(c) == 0, F.lit(None).cast("double")).when(
        (bad == 0) & dec_sum.isNotNull(), dec_sum.cast("double")
    ).otherwise(F.sum(c))


def discount_policy_totals(raw: DataFrame) -> DataFrame:
    """Rows, rows with revenue, revenue and units under the ``drop``,
    ``keep_null`` and ``clip`` discount policies, from one scan of the input."""
    nulled = na_token_nulls(raw.select("quantity", "unit_price", "discount_percent"))
    staged = nulled.select(
        coerce_quantity(F.col("quantity")).alias("q"),
        coerce_unit_price(F.col("unit_price")).alias("p"),
        parse_number(F.col("discount_percent")).alias("d"),
    )
    d = F.col("d")
    in_range = d.between(0.0, 1.0)
    kept_rev = F.when(in_range, revenue(F.col("q"), F.col("p"), d))
    clip_rev = revenue(F.col("q"), F.col("p"), clip_discount(d))
    keep_null_rows = d.isNull() | in_range
    totals = staged.agg(
        F.count_if(in_range).alias("drop_rows"),
        F.count_if(keep_null_rows).alias("keep_null_rows"),
        F.count(F.lit(1)).alias("clip_rows"),
        _exact_sum(kept_rev).alias("kept_revenue"),
        _exact_sum(clip_rev).alias("clip_revenue"),
        units(F.when(in_range, F.col("q"))).try_cast("bigint").alias("drop_qty"),
        units(F.when(keep_null_rows, F.col("q"))).try_cast("bigint").alias("keep_null_qty"),
        units("q").try_cast("bigint").alias("clip_qty"),
    )
    def row(policy, rows, revenue_rows, total_revenue, qty):
        return F.struct(
            F.lit(policy).alias("policy"),
            F.col(rows).cast("bigint").alias("row_count"),
            F.col(revenue_rows).cast("bigint").alias("revenue_rows"),
            F.col(total_revenue).cast("double").alias("total_revenue"),
            F.coalesce(F.col(qty), F.lit(0)).cast("bigint").alias("total_qty"),
        )

    return totals.select(
        F.inline(
            F.array(
                row("drop", "drop_rows", "drop_rows", "kept_revenue", "drop_qty"),
                row("keep_null", "keep_null_rows", "drop_rows", "kept_revenue", "keep_null_qty"),
                row("clip", "clip_rows", "clip_rows", "clip_revenue", "clip_qty"),
            )
        )
    )


def cleaning_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: values missing (after missing tokens) and values present
    but unusable by the cleaning rules.  One scan, one row per column; the
    costly rule steps are projected once before the counts."""
    nulled = na_token_nulls(raw.select(*RAW_COLUMNS))
    c = F.col
    staged = with_sale_date(
        with_region(
            with_label(with_label(nulled, "product_name", "_product"), "category", "_category"),
            "region", "_region",
        ),
        "sale_date", "_date",
    ).select(
        "*",
        parse_number(c("quantity")).alias("_q"),
        parse_number(c("unit_price")).alias("_p"),
        parse_number(c("discount_percent")).alias("_d"),
    )
    invalid = {
        "order_id": F.lit(False),
        "product_name": c("_product") == UNKNOWN,
        "category": c("_category") == UNKNOWN,
        "quantity": c("_q").isNull() | c("_q").try_cast("bigint").isNull(),
        "unit_price": c("_p").isNull(),
        "discount_percent": c("_d").isNull() | ~c("_d").between(0.0, 1.0),
        "region": c("_region") == UNKNOWN,
        "sale_date": c("_date").isNull(),
        "customer_email": F.lit(False),
    }
    aggs = []
    for name in RAW_COLUMNS:
        aggs.append(F.count_if(c(name).isNull()).alias(f"{name}__missing"))
        aggs.append(F.count_if(c(name).isNotNull() & invalid[name]).alias(f"{name}__invalid"))
    counts = staged.agg(*aggs)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"{name}__missing").cast("bigint").alias("missing_count"),
                        F.col(f"{name}__invalid").cast("bigint").alias("invalid_count"),
                    )
                    for name in RAW_COLUMNS
                ]
            )
        )
    )


def product_label_variants(raw: DataFrame) -> DataFrame:
    """One row per normalised product label and raw spelling (after missing
    tokens), with its line count, so spellings the label rule keeps apart
    (inner spaces, deleted hyphens) can be found.  One row per pair rather
    than a list per label, so no label's spellings are gathered in one row."""
    nulled = na_token_nulls(raw.select("product_name"))
    pairs = nulled.select(
        label(F.col("product_name")).alias("product_name"),
        F.col("product_name").alias("product_name_raw"),
    )
    return (
        pairs.groupBy("product_name", "product_name_raw")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .orderBy("product_name", F.desc("line_count"), F.asc_nulls_first("product_name_raw"))
    )


def order_consistency_report(raw: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer, sale date or region.

    Every raw line counts (the clip policy keeps them all).  Emails compare
    lower-cased and stripped, missing ones ignored; dates compare as sale days
    (a time of day may be present or not), unparseable ones ignored; regions compare as standardised,
    ``unknown`` ignored.  Disagreement is ``min != max`` per order, so each
    order needs only running minimum and maximum values, computed map-side.
    Lines without an order id are left out.
    """
    cleaned = clean_sales(raw, "clip").where(F.col("order_id").isNotNull())
    email = F.when(
        F.col("customer_email") != F.lit(EMAIL_SENTINEL),
        strip_unicode(F.lower(F.col("customer_email"))),
    )
    region = F.when(F.col("region") != F.lit(UNKNOWN), F.col("region"))
    staged = cleaned.select(
        "order_id", email.alias("email"), F.to_date("sale_date").alias("sale_day"), region.alias("region")
    )
    per_order = staged.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        (F.min("email") != F.max("email")).alias("customer_differs"),
        (F.min("sale_day") != F.max("sale_day")).alias("date_differs"),
        (F.min("region") != F.max("region")).alias("region_differs"),
    )
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("customer_differs", "date_differs", "region_differs")]
    return (
        per_order.select("order_id", "line_count", *flags)
        .where(F.col("customer_differs") | F.col("date_differs") | F.col("region_differs"))
        .orderBy("order_id")
    )


def region_spelling_report(raw: DataFrame) -> DataFrame:
    """One row per raw region spelling (after missing tokens) with the standard
    region it maps to and its line count, to review first-letter matches."""
    nulled = na_token_nulls(raw.select("region"))
    mapped = with_region(nulled.withColumnRenamed("region", "region_raw"), "region_raw", "region")
    return (
        mapped.groupBy("region", "region_raw")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .select("region_raw", "region", "line_count")
        .orderBy("region", F.desc("line_count"), F.asc_nulls_first("region_raw"))
    )


def date_format_coverage(raw: DataFrame, forms: Sequence[str] = DATE_FORMS) -> DataFrame:
    """Lines, first and last date per date form, each line counted under the first
    form that reads it; ``unreadable`` and ``missing`` count the other lines.  Forms
    that read nothing have a row as well."""
    forms = list(dict.fromkeys(forms))
    text = F.col("sale_date")
    read = na_token_nulls(raw.select("sale_date")).select(
        text, *(date_in_form(text, form).alias(f"_{i}") for i, form in enumerate(forms))
    )
    named = (F.when(F.col(f"_{i}").isNotNull(), form) for i, form in enumerate(forms))
    lines = read.select(
        F.coalesce(*named, F.when(text.isNull(), "missing"), F.lit("unreadable")).alias("date_form"),
        F.coalesce(*(F.col(f"_{i}") for i in range(len(forms))), F.lit(None)).cast("date").alias("date"),
    )
    found = lines.groupBy("date_form").agg(
        F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    rows = raw.sparkSession.createDataFrame([(x,) for x in [*forms, "unreadable", "missing"]], "date_form string")
    return rows.join(found, "date_form", "left").select(
        "date_form", F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"), "first_date", "last_date"
    )


def customer_email_variants(raw: DataFrame) -> DataFrame:
    """Emails that differ only in case or outer white space: one row per
    spelling of such a customer, with the shared lower-cased, stripped form,
    the number of spellings and the spelling's line count.

    Spellings are counted per (form, spelling) first; the window then spans
    only the few spellings of one form, never its lines.
    """
    nulled = na_token_nulls(raw.select("customer_email")).where(F.col("customer_email").isNotNull())
    spellings = nulled.groupBy(
        strip_unicode(F.lower(F.col("customer_email"))).alias("customer_key"),
        F.col("customer_email").alias("email_spelling"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    counted = spellings.withColumn(
        "spelling_count", F.count(F.lit(1)).over(Window.partitionBy("customer_key")).cast("bigint")
    )
    return (
        counted.where(F.col("spelling_count") > 1)
        .select("customer_key", "email_spelling", "spelling_count", "line_count")
        .orderBy("customer_key", F.desc("line_count"), "email_spelling")
    )
