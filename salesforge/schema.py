"""Column names, schemas and fixed values shared by every route."""

from pyspark.sql import types as T

# The nine fields of one raw order line, in file order.
RAW_COLUMNS = (
    "order_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_percent",
    "region",
    "sale_date",
    "customer_email",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Cleaned order line; month and region are also the storage partition columns.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("discount_percent", T.DoubleType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("sale_date", T.TimestampNTZType(), True),
        T.StructField("customer_email", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("revenue", T.DoubleType(), True),
    ]
)
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)
PARTITION_COLUMNS = ("month", "region")

# Records as a Kafka source hands them over (and as the topic tables store them).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Missing-value tokens: pandas' default CSV NA strings, matched exactly
# (case and white space included).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stands in for a missing customer email; all anonymous buyers form one customer.
EMAIL_SENTINEL = "unknown@example.com"
UNKNOWN = "unknown"

# Placeholders the legacy (stringified-missing) cleaner produces.
LEGACY_MISSING_LABEL = "nan"
LEGACY_MISSING_MONTH = "NaT"

# The eight stored summary tables, in build order.
SUMMARY_TABLES = (
    "monthly_sales_summary",
    "top_products",
    "region_wise_performance",
    "category_discount_map",
    "anomaly_records",
    "category_sales_trend",
    "customer_order_summary",
    "discount_effectiveness",
)
