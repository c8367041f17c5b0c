"""A per-micro-batch monitor of the topic consumer.

For every micro-batch the monitor appends one row: records read, records
decoded, records quarantined, header echoes, and the oldest and newest publish
times.  It is the table form of a consumer's per-flush progress lines, for
alerting on dirt or lag.  A batch retried after a failure appends its row
again; readers keep one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators.records import with_decoded


def batch_stats(batch: DataFrame, batch_id: int) -> DataFrame:
    """One row of counts and publish-time range for a batch of topic records."""
    decoded = with_decoded(batch)
    ok = F.col("_decodable")
    echo = ok & F.col("_rec").getField("order_id").eqNullSafe("order_id")
    return decoded.agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(ok).cast("bigint").alias("decoded"),
        F.count_if(~ok).cast("bigint").alias("quarantined"),
        F.count_if(echo).cast("bigint").alias("header_echoes"),
        F.min("timestamp").alias("oldest_publish"),
        F.max("timestamp").alias("newest_publish"),
    ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")


def start_stream_monitor(
    records: DataFrame,
    monitor_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "30 seconds",
):
    """Append one row per micro-batch of ``records`` under ``monitor_dir``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch_stats(batch, batch_id).write.mode("append").parquet(monitor_dir)

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_monitor(spark: SparkSession, monitor_dir: str) -> DataFrame:
    """The monitor table, one row per micro-batch, in batch order."""
    rows = spark.read.parquet(monitor_dir)
    measures = [c for c in rows.columns if c != "batch_id"]
    return (
        rows.groupBy("batch_id")
        .agg(F.max_by(F.struct(*measures), F.col("records")).alias("_row"))
        .select("batch_id", *[F.col("_row").getField(c).alias(c) for c in measures])
        .orderBy("batch_id")
    )
