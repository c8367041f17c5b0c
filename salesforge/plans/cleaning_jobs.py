"""Cleaning-rule jobs over ``sales_raw`` and ``sales_export``.

The single-column jobs show the raw text beside the rule's result for every
input row, which is how a data team inspects one rule in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.functions import (
    clip_discount,
    coerce_quantity,
    coerce_unit_price,
    derive_month,
    fill_email,
    parse_number,
)
from salesforge.operators.cleaning import (
    clean_sales,
    clean_typed_export,
    filter_discount,
    na_token_nulls,
    revenue,
    with_label,
    with_region,
    with_sale_date,
)
from salesforge.plans.inputs import read_sales_raw, read_table


def _nulled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return na_token_nulls(read_sales_raw(spark, tables_dir))


def na_token_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with missing-value tokens turned into NULL."""
    return _nulled(spark, tables_dir)


def _raw_and_rule(spark, tables_dir, column, rule, name=None):
    name = name or column
    return _nulled(spark, tables_dir).select(
        F.col(column).alias(f"{column}_raw"), rule(F.col(column)).alias(name)
    )


def coerce_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_rule(spark, tables_dir, "quantity", coerce_quantity)


def coerce_unit_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_rule(spark, tables_dir, "unit_price", coerce_unit_price)


def discount_clip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_rule(
        spark, tables_dir, "discount_percent", lambda c: clip_discount(parse_number(c))
    )


def _raw_and_staged(spark, tables_dir, column, add):
    raw = _nulled(spark, tables_dir).select(F.col(column).alias(f"{column}_raw"))
    return add(raw, f"{column}_raw", column).select(f"{column}_raw", column)


def standardize_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_staged(spark, tables_dir, "region", with_region)


def normalize_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_staged(spark, tables_dir, "category", with_label)


def normalize_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_staged(spark, tables_dir, "product_name", with_label)


def parse_sale_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_staged(spark, tables_dir, "sale_date", with_sale_date)


def derive_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _raw_and_staged(spark, tables_dir, "sale_date", with_sale_date)
    return parsed.select("*", derive_month(F.col("sale_date")).alias("month"))


def fill_email_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_and_rule(spark, tables_dir, "customer_email", fill_email)


def discount_filter_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_discount(_nulled(spark, tables_dir), "drop")


def discount_filter_keep_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_discount(_nulled(spark, tables_dir), "keep_null")


def derive_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filter_discount(_nulled(spark, tables_dir), "drop").select(
        coerce_quantity(F.col("quantity")).alias("quantity"),
        coerce_unit_price(F.col("unit_price")).alias("unit_price"),
        "discount_percent",
    )
    return kept.select(
        "*",
        revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_percent")).alias("revenue"),
    )


def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch cleaner (drop policy) over every raw row."""
    return clean_sales(read_sales_raw(spark, tables_dir), "drop")


def clean_sales_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream cleaner (keep-null policy) over every raw row."""
    return clean_sales(read_sales_raw(spark, tables_dir), "keep_null")


def clean_sales_clip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaner with the clip policy: every raw row survives."""
    return clean_sales(read_sales_raw(spark, tables_dir), "clip")


def clean_sales_legacy_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch cleaner with stringified-missing placeholders (nan, north, NaT)."""
    return clean_sales(read_sales_raw(spark, tables_dir), "drop", legacy_nulls=True)


def clean_typed_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch cleaner over the typed export (price and discount already doubles)."""
    return clean_typed_export(read_table(spark, tables_dir, "sales_export"), "drop")
