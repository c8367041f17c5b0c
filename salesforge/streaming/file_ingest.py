"""CSV drop files streamed straight into the cleaned Parquet dataset.

New files are read and bound by header name exactly as the batch scan does
(see ``sources.csv_files``); cleaning and the partitioned file sink, with its
exactly-once commit log, stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators.cleaning import clean_sales
from salesforge.operators.records import drop_header_rows
from salesforge.schema import PARTITION_COLUMNS, RAW_COLUMNS
from salesforge.sources.csv_files import bind_by_header, configure_reader
from salesforge.streaming.etl import clustered
from salesforge.streaming.sources import limit_files

def csv_file_stream(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = RAW_COLUMNS,
    width: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw text columns of new CSV files under ``folder`` as a stream, bound
    by each file's header names, with missing tokens as NULL."""
    width = width or len(columns)
    reader = limit_files(configure_reader(spark.readStream, width), max_files_per_trigger)
    positional = reader.csv(folder).select("*", F.col("_metadata.file_path").alias("_file"))
    return bind_by_header(positional, width, columns)


def cleaned_file_stream(
    spark: SparkSession, folder: str, policy: str = "keep_null", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New CSV files cleaned by the stream rules: header lines repeated inside a
    file (``order_id`` equal to ``order_id``) are dropped first."""
    return clean_sales(drop_header_rows(csv_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)), policy)


def start_file_ingest(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    checkpoint_dir: str,
    policy: str = "keep_null",
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "30 seconds",
    files_per_folder: int = 1,
):
    """Stream new files under ``folder`` into ``output_dir`` (Parquet by month
    and region).  The checkpoint records the files already taken, so a restart
    neither re-reads nor skips a file, and a file changed after it was taken is
    not read again. Raise ``files_per_folder`` when one task can't write a
    micro-batch's rows of a month and region."""
    writer = (
        clustered(cleaned_file_stream(spark, folder, policy, max_files_per_trigger), files_per_folder)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
