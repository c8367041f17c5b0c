"""Reading the input tables of a folder (``<tables_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.schema import RAW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it yields fewer partitions.

    A table stored as one large row group is read by a single task, and the
    cleaning rules (regular expressions over every text field) would then run
    on one core.  One round-robin shuffle of the raw rows costs far less.
    Tables stored as many files or row groups already yield enough partitions
    and are read as they are.
    """
    try:
        parallelism = spark.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the scan as it is.
        return df
    if partitions < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread(spark, spark.read.parquet(table_path(tables_dir, name)))


def read_sales_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines: the nine text fields as a CSV reader hands them over."""
    return read_table(spark, tables_dir, "sales_raw").select(*RAW_COLUMNS)
