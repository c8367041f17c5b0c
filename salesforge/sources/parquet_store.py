"""The cleaned dataset: Parquet partitioned by month, then region."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators.measures import line_count, line_measures, total
from salesforge.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, PARTITION_COLUMNS


def write_partitioned(
    cleaned: DataFrame,
    target_dir: str,
    max_records_per_file: int = 5_000_000,
    table: str | None = None,
) -> None:
    """Write cleaned rows as a new dataset under ``target_dir/month=…/region=…``.

    The target must not exist yet: a run writes its own new folder (a run id
    in the path), so the dataset read back holds exactly this run's rows and
    nothing earlier is ever deleted.  Rows are rebalanced on the partition
    columns before the write: unlike a plain ``repartition`` this lets adaptive
    execution split a hot folder such as ``month=unknown`` over several tasks
    and files, while small folders still get few files.  With ``table`` the
    dataset is also an external table of that name.
    """
    writer = (
        cleaned.select(*CLEANED_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("maxRecordsPerFile", max_records_per_file)
        .mode("errorifexists")
    )
    if table is None:
        writer.parquet(target_dir)
    else:
        writer.format("parquet").option("path", target_dir).saveAsTable(table)


def publish_cleaned(cleaned: DataFrame, target_dir: str, database: str, name: str = "current_sales") -> DataFrame:
    """Store a cleaning run and let ``database.name`` stand for it; the rows read by that name.

    The run becomes a table of its own. The lasting name is a view, switched in one step once the
    run has been written, so a run that fails leaves the earlier one in place.
    """
    spark = cleaned.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    run = f"`{database}`.`{name}_{uuid.uuid4().hex[:12]}`"
    write_partitioned(cleaned, target_dir, table=run)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {', '.join(CLEANED_COLUMNS)} FROM {run}")
    return spark.table(f"`{database}`.`{name}`")


def dealt_to_files(rows: DataFrame, report: DataFrame, file_bytes: int) -> DataFrame:
    """A dataset's rows dealt out by month, region and future file, given its ``store_file_report``."""
    files = F.least("file_count", F.ceil(F.col("total_bytes") / file_bytes))
    # One row for each folder, so the sales needn't move to meet them.
    folders = F.broadcast(report.select(*PARTITION_COLUMNS, files.alias("_files")))
    part = F.pmod(F.xxhash64(*CLEANED_COLUMNS), F.col("_files"))
    return rows.join(folders, list(PARTITION_COLUMNS)).withColumn("_part", part).repartition(*PARTITION_COLUMNS, "_part")


def compact_store(spark: SparkSession, dataset_dir: str, target_dir: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite a dataset of many small files as a new one with files of about ``file_bytes``.

    Returns files before and after, rows and revenue per month and region. The old dataset stays.
    Raises an error if the two don't hold the same rows.
    """
    folder = list(PARTITION_COLUMNS)
    before = store_file_report(spark, dataset_dir)
    dealt = dealt_to_files(read_cleaned(spark, dataset_dir), before, file_bytes)
    dealt.select(*CLEANED_COLUMNS).write.partitionBy(*folder).mode("errorifexists").parquet(target_dir)

    def contents(path: str) -> DataFrame:
        digest = F.sum(F.xxhash64(*CLEANED_COLUMNS).cast("decimal(20,0)")).alias("digest")
        return read_cleaned(spark, path).groupBy(*folder).agg(F.count(F.lit(1)).alias("row_count"), digest)

    if not contents(dataset_dir).exceptAll(contents(target_dir)).isEmpty():
        raise RuntimeError(f"{target_dir} doesn't hold the rows of {dataset_dir}")
    revenue = line_measures(read_cleaned(spark, target_dir), folder).select(*folder, line_count().alias("row_count"), total("revenue").alias("total_revenue"))
    counts = [report.select(*folder, F.col("file_count").alias(name)) for report, name in ((before, "files_before"), (store_file_report(spark, target_dir), "files_after"))]
    return revenue.join(counts[0], folder).join(counts[1], folder)


def read_cleaned(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The stored dataset with its cleaned types; month and region come from the
    folder names as strings."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(dataset_dir).select(*CLEANED_COLUMNS)


def register_cleaned_view(spark: SparkSession, dataset_dir: str, name: str = "cleaned") -> DataFrame:
    """Register a temporary view over every partition of the dataset."""
    read_cleaned(spark, dataset_dir).createOrReplaceTempView(name)
    return spark.table(name)


def read_month_range(spark: SparkSession, dataset_dir: str, first_month: str, last_month: str) -> DataFrame:
    """Rows of months ``first_month``..``last_month`` (``yyyy-MM``, inclusive).

    The predicate touches only the ``month`` partition column, so Spark prunes
    to the folders of the range and never lists or opens the others.  The
    ``unknown`` month is never part of a range.
    """
    month = F.col("month")
    in_range = (
        month.between(first_month, last_month)
        & month.rlike(r"^\d{4}-\d{2}$")
    )
    return read_cleaned(spark, dataset_dir).where(in_range)


def store_file_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Per month/region folder of a stored dataset: data files, rows, bytes and
    the smallest and mean file size, to decide when many small files (as a
    stream sink leaves them) should be rewritten.

    Only file metadata and row counts are read, never data columns; files are
    grouped per (folder, file) first, then per folder.
    """
    files = spark.read.schema(CLEANED_SCHEMA).parquet(dataset_dir).select(
        "month",
        "region",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    per_file = files.groupBy("month", "region", "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("file_size")
    )
    return (
        per_file.groupBy("month", "region")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("file_count"),
            F.sum("rows").cast("bigint").alias("row_count"),
            F.sum("file_size").cast("bigint").alias("total_bytes"),
            F.min("file_size").cast("bigint").alias("smallest_file_bytes"),
            F.avg("file_size").alias("mean_file_bytes"),
        )
        .orderBy("month", "region")
    )
