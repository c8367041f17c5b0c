"""Stored summary tables: build or replace, list, read back in order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators import summaries
from salesforge.schema import SUMMARY_TABLES

# Defined row order of each stored summary; rows are sorted on read because a
# table keeps no order of its own.
SUMMARY_ORDER = {
    "monthly_sales_summary": [("month", "asc")],
    "top_products": [("total_revenue", "desc"), ("product_name", "asc")],
    "region_wise_performance": [("total_revenue", "desc"), ("region", "asc")],
    "category_discount_map": [("avg_discount", "desc"), ("category", "asc")],
    "anomaly_records": [("order_revenue", "desc"), ("order_id", "asc")],
    "category_sales_trend": [("month", "asc"), ("category", "asc")],
    "customer_order_summary": [("total_revenue", "desc"), ("customer_email", "asc")],
    "discount_effectiveness": [("total_revenue", "desc"), ("category", "asc")],
}


#: The columns by which each stored summary groups.
GROUP_COLUMNS = {
    "monthly_sales_summary": ("month",),
    "top_products": ("product_name",),
    "region_wise_performance": ("region",),
    "category_discount_map": ("category",),
    "anomaly_records": ("order_id",),
    "category_sales_trend": ("month", "category"),
    "customer_order_summary": ("customer_email",),
    "discount_effectiveness": ("category",),
}
#: The measures of all summaries under one name each: type and names in the tables.
MEASURES = {
    "total_revenue": ("double", ("total_revenue", "order_revenue")),
    "total_units": ("bigint", ("total_units", "total_qty")),
    "avg_discount": ("double", ("avg_discount",)),
    "item_count": ("bigint", ("line_items", "total_orders")),
}


def order_columns(name: str):
    """Sort expressions of a summary's defined order (NULLs last)."""
    return [
        F.desc_nulls_last(c) if how == "desc" else F.asc_nulls_last(c)
        for c, how in SUMMARY_ORDER[name]
    ]


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def build_summaries(cleaned: DataFrame, cube: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight summary tables; month/region/category ones roll up from ``cube``
    (partial measures per month, region and category) when it is given.
    They are unsorted: a table keeps no order, and ``read_summary`` sorts."""
    return {
        "monthly_sales_summary": summaries.monthly_sales_summary(cleaned, cube=cube, ordered=False),
        "top_products": summaries.top_products(cleaned),
        "region_wise_performance": summaries.region_wise_performance(cleaned, cube=cube, ordered=False),
        "category_discount_map": summaries.category_discount_map(cleaned, cube=cube, ordered=False),
        "anomaly_records": summaries.anomaly_records(cleaned),
        "category_sales_trend": summaries.category_sales_trend(cleaned, cube=cube, ordered=False),
        "customer_order_summary": summaries.customer_order_summary(cleaned, ordered=False),
        "discount_effectiveness": summaries.discount_effectiveness(cleaned, cube=cube, ordered=False),
    }


def materialize_tables(
    spark: SparkSession,
    cleaned: DataFrame,
    database: str,
    work_dir: str,
    parallel_writes: int = 4,
) -> DataFrame:
    """Build or replace the eight summary tables in ``database`` and list them.

    ``work_dir`` is a new folder of this run.  The month/region/category
    partial aggregate is written there once (a small table, one row per
    combination present) and the five summaries over those keys roll up from
    it, so the cleaned rows are scanned four times (cube, products, orders,
    customers) instead of eight.  Each table is stored under ``work_dir`` and
    registered as an external table: replacing it swaps the catalog entry and
    leaves any earlier run's files where they are.
    """
    summaries.sales_cube_measures(cleaned).write.mode("errorifexists").parquet(f"{work_dir}/cube")
    cube = spark.read.parquet(f"{work_dir}/cube")

    def store(item) -> None:
        name, frame = item
        (
            frame.write.mode("overwrite")
            .format("parquet")
            .option("path", f"{work_dir}/tables/{name}")
            .saveAsTable(f"`{database}`.`{name}`")
        )

    # The eight writes are independent jobs; submitting them from a few threads
    # lets the cluster run their small final stages side by side.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(store, build_summaries(cleaned, cube).items()))
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per stored summary table of ``database``: name and row count."""
    present = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN `{database}`").collect()
        if not row.isTemporary
    }
    listing = None
    for name in SUMMARY_TABLES:
        if name not in present:
            continue
        one = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        listing = one if listing is None else listing.unionByName(one)
    if listing is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return listing.orderBy("table_name")


def read_summary(spark: SparkSession, database: str, name: str = "monthly_sales_summary") -> DataFrame:
    """A stored summary, sorted on read in its defined order."""
    if name not in SUMMARY_ORDER:
        raise ValueError(f"unknown summary table {name!r}")
    return spark.table(f"`{database}`.`{name}`").orderBy(*order_columns(name))


def all_summary_rows(spark: SparkSession, database: str) -> DataFrame:
    """The rows of all eight stored summaries in one shape, to compare databases with each other."""
    rows = None
    for name, groups in GROUP_COLUMNS.items():
        table = spark.table(f"`{database}`.`{name}`")
        keys = [F.col(groups[i]) if i < len(groups) else F.lit(None).cast("string") for i in range(2)]
        measures = [
            next((F.col(c) for c in names if c in table.columns), F.lit(None)).cast(kind).alias(measure)
            for measure, (kind, names) in MEASURES.items()
        ]
        one = table.select(F.lit(name).alias("table_name"), keys[0].alias("group_key"), keys[1].alias("sub_key"), *measures)
        rows = one if rows is None else rows.unionByName(one)
    return rows
