"""The line-splitting producer: CSV drop files to JSON messages on a topic.

New files are taken up by a checkpointed file stream, each as one text: drop files are many and bounded in
size. A text is cut in lines and every line paired with the file's header, all in one projection. A
folder-backed topic is written by Spark's file sink. Its log names the files of each finished micro-batch,
and Spark's readers, batch and stream, go by that log; so a micro-batch that was stopped and done again is
there once. Kafka delivers at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesforge.operators.records import encode_json, header_names, split_line_by_header
from salesforge.schema import RAW_COLUMNS
from salesforge.streaming.sources import text_file_stream

#: Turns a stream of JSON texts (``value``, ``file``, ``line_no``) into a writer to a topic.
Sink = Callable[[DataFrame], DataStreamWriter]
_BOM = "﻿"
#: A quoted field, which may hold line feeds and, if nothing closes it, the rest of the file; or a plain one.
#: A quote in the middle of a field is text.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,\n]*+|[^",\n][^,\n]*+|)'
_LINE = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"


def logical_lines(text: Column) -> Column:
    """The lines of a file as an array. A line feed inside a quoted field continues the line."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(1))


def records_of_files(files: DataFrame) -> DataFrame:
    """JSON texts of all lines of files (``value``, ``file``), header and empty lines included, with ``line_no`` from 0."""
    lines = files.select("file", logical_lines(F.regexp_replace("value", rf"\A{_BOM}", "")).alias("lines"))
    named = lines.select("file", header_names(F.get("lines", F.lit(0))).alias("names"), "lines")
    # An outer one, as Spark would cut the text once more to leave out empty files before it.
    each = named.select("file", "names", F.posexplode_outer("lines").alias("line_no", "line")).where("line_no is not null")
    records = each.select("file", "line_no", *split_line_by_header(F.col("line"), F.col("names"), RAW_COLUMNS))
    return encode_json(records, keep=("file", "line_no"))


def kafka_sink(bootstrap_servers: str, topic: str, **options: str) -> Sink:
    """Send unkeyed messages to a Kafka topic (needs the Kafka connector)."""
    if not topic:
        raise ValueError("a topic name is required")
    settings = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **options}
    return lambda records: records.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka").options(**settings)


def folder_topic_sink(topic_dir: str, topic: str) -> Sink:
    """Append messages as topic records (null key, UTF-8 value) to Parquet files under ``topic_dir``.

    A file's lines are in one topic partition, in order of their offsets.
    """
    if not topic:
        raise ValueError("a topic name is required")
    place = F.xxhash64("file")
    # The upper bits of an offset stand for the file, the lower ones for the line.
    offset = F.shiftleft(place.bitwiseAND(F.lit((1 << 39) - 1)), 24) + F.col("line_no")

    def write(records: DataFrame) -> DataStreamWriter:
        return records.select(
            F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(topic).alias("topic"),
            F.pmod(F.shiftright(place, 40), F.lit(16)).cast("int").alias("partition"), offset.alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).writeStream.format("parquet").option("path", topic_dir)

    return write


def start_producer(
    spark: SparkSession,
    folder: str,
    checkpoint_dir: str,
    sink: Sink,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Publish every line of new files under ``folder`` through ``sink``.  The
    checkpoint lists the files already sent, so a restart resumes after them."""
    writer = sink(records_of_files(text_file_stream(spark, folder, max_files_per_trigger)))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
