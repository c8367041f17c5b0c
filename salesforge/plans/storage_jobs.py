"""Jobs that store the cleaned dataset and the summary tables, then read them.

Outputs go to a new folder under the session's checkpoint root (the shared
folder a cluster names in ``spark.checkpoint.dir``), so every run is
independent and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators.cleaning import clean_typed_export
from salesforge.operators.feeds import dashboard_feeds
from salesforge.operators.measures import line_count, line_measures, quantity_total, total
from salesforge.operators.summaries import anomaly_records
from salesforge.plans.inputs import read_table
from salesforge.plans.summary_jobs import cleaned_sales
from salesforge.schema import SUMMARY_TABLES
from salesforge.session import work_area
from salesforge.sources import lookup_store, parquet_store, period_counts, tables

REPORT_DATABASE = "sales_reports"


def store_cleaned(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Clean ``sales_raw`` (drop policy) into a new partitioned dataset; its path."""
    target = f"{work_area(spark, job)}/cleaned"
    parquet_store.write_partitioned(cleaned_sales(spark, tables_dir), target)
    return target


def partitioned_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned rows partitioned by month then region; read them back."""
    return parquet_store.read_cleaned(spark, store_cleaned(spark, tables_dir, "partitioned_write"))


def cleaned_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the view ``cleaned`` over the stored dataset and return its rows."""
    return parquet_store.register_cleaned_view(spark, store_cleaned(spark, tables_dir, "cleaned_view"))


def month_range_summary(
    spark: SparkSession, dataset_dir: str, first_month: str = "2025-01", last_month: str = "2025-12"
) -> DataFrame:
    """Revenue, units and lines per month and region for a month range, read
    only from that range's partitions."""
    rows = parquet_store.read_month_range(spark, dataset_dir, first_month, last_month)
    return (
        line_measures(rows, ["month", "region"])
        .select(
            "month",
            "region",
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_qty"),
            line_count().alias("line_count"),
        )
        .orderBy("month", "region")
    )


def month_range_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_range_summary(spark, store_cleaned(spark, tables_dir, "month_range_summary"))


def build_report_tables(spark: SparkSession, tables_dir: str, job: str, database: str = REPORT_DATABASE) -> DataFrame:
    """Store the cleaned dataset, register ``cleaned`` and build the summary tables."""
    area = work_area(spark, job)
    dataset = f"{area}/cleaned"
    parquet_store.write_partitioned(cleaned_sales(spark, tables_dir), dataset)
    view = parquet_store.register_cleaned_view(spark, dataset)
    tables.ensure_database(spark, database)
    return tables.materialize_tables(spark, view, database, work_dir=f"{area}/summaries")


def materialize_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build or replace the eight summary tables and list them with row counts."""
    return build_report_tables(spark, tables_dir, "materialize_tables")


def table_read_job(spark: SparkSession, tables_dir: str, name: str = "monthly_sales_summary") -> DataFrame:
    """Read a stored summary back, sorted in its defined order."""
    build_report_tables(spark, tables_dir, "table_read")
    return tables.read_summary(spark, REPORT_DATABASE, name)


def dashboard_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the eight report feeds from the stored summary tables."""
    build_report_tables(spark, tables_dir, "dashboard_feeds")
    stored = {name: spark.table(f"`{REPORT_DATABASE}`.`{name}`") for name in SUMMARY_TABLES}
    return dashboard_feeds(stored)


def typed_export_summaries_job(spark: SparkSession, tables_dir: str, database: str = "export_reports") -> DataFrame:
    """Store the eight summaries of the typed export in a database of their own; all their rows."""
    cleaned = clean_typed_export(read_table(spark, tables_dir, "sales_export"))
    tables.ensure_database(spark, database)
    tables.materialize_tables(spark, cleaned, database, work_dir=work_area(spark, "typed_export_summaries"))
    return tables.all_summary_rows(spark, database)


def publish_current_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed export, then the raw sales, under one name; what that name showed after each."""
    shown = None
    runs = clean_typed_export(read_table(spark, tables_dir, "sales_export")), cleaned_sales(spark, tables_dir)
    for number, cleaned in enumerate(runs, 1):
        current = parquet_store.publish_cleaned(cleaned, f"{work_area(spark, 'current_sales')}/cleaned", REPORT_DATABASE)
        one = line_measures(current, ["month"]).select(
            F.lit(number).alias("run_no"), "month", line_count().alias("line_count"),
            total("revenue").alias("total_revenue"), quantity_total().alias("total_qty"),
        )
        shown = one if shown is None else shown.unionByName(one)
    return shown


def buyers_in_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many customers and orders every span of months had, from stored sketches."""
    store = work_area(spark, "buyers_in_any_period")
    period_counts.add_sales(cleaned_sales(spark, tables_dir), store)
    return period_counts.counts_by_period(spark, store)


def order_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the orders with most revenue, looked up in a store made for it."""
    cleaned, store = cleaned_sales(spark, tables_dir), f"{work_area(spark, 'order_lookup')}/sales"
    lookup_store.store_for_lookups(cleaned, store)
    top = [row.order_id for row in anomaly_records(parquet_store.read_cleaned(spark, store)).collect()]
    return lookup_store.order_lines(spark, store, top)
