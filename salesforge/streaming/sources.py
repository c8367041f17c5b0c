"""Streaming sources: a Kafka topic, a folder-backed topic, CSV drop files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from salesforge.schema import TOPIC_RECORD_SCHEMA

TOPIC_COLUMNS = tuple(f.name for f in TOPIC_RECORD_SCHEMA.fields)
#: The most that the files of a micro-batch hold together, unless their number is limited instead.
BATCH_BYTES = 512 << 20


def limit_files(reader: DataStreamReader, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """Limit the files of a micro-batch, to a number if one is given, else by their size.

    A micro-batch has fixed costs. By size, many small files don't make many micro-batches.
    """
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = 50_000,
    min_offsets_per_trigger: int | None = 50_000,
    max_trigger_delay: str = "30s",
    **options: str,
) -> DataFrame:
    """Records of ``topic`` as a stream, from the earliest offset on a new checkpoint.

    A micro-batch starts once ``min_offsets_per_trigger`` records are waiting
    or ``max_trigger_delay`` has passed since the last one, and holds at most
    ``max_offsets_per_trigger`` records: the size-or-idle-time flush of a
    buffering consumer, with offsets committed in the checkpoint.  Needs the
    Kafka connector on the classpath.
    """
    if not topic:
        raise ValueError("a topic name is required")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .option("failOnDataLoss", "true")
    )
    if min_offsets_per_trigger:
        reader = reader.option("minOffsetsPerTrigger", min_offsets_per_trigger).option(
            "maxTriggerDelay", max_trigger_delay
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*TOPIC_COLUMNS)


def folder_topic_records(
    spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records stored as Parquet files (topic record schema) under ``topic_dir``
    as a stream; files are taken up once, new files as they appear.  Of a topic
    that a stream writes, only finished micro-batches are read."""
    reader = limit_files(spark.readStream.schema(TOPIC_RECORD_SCHEMA), max_files_per_trigger)
    return reader.parquet(topic_dir).select(*TOPIC_COLUMNS)


def text_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The text files under ``folder`` as a stream, a row for each: ``value`` and ``file``."""
    reader = limit_files(spark.readStream.option("recursiveFileLookup", True), max_files_per_trigger)
    return reader.text(folder, wholetext=True).select("value", F.col("_metadata.file_path").alias("file"))
