"""Running totals over the cleaned sales stream, kept in checkpointed state.

Each total is a streaming aggregation in update mode: a micro-batch emits only
the groups it changed, and the sink appends those rows under
``changes_dir/batch=N``.  The current totals are the latest row of every
group; a batch retried after a failure appends the same rows again, which
leaves the latest values unchanged.  Nothing is ever deleted.  No watermark: a late sale
updates its own month whenever it arrives, and no group is ever closed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators.measures import (
    line_count,
    line_parts,
    mean,
    quantity_total,
    total,
)


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("month").agg(*line_parts()).select(
        "month",
        total("revenue").alias("total_revenue"),
        quantity_total().alias("total_qty"),
        mean("discount_percent").alias("avg_discount"),
        line_count().alias("line_count"),
    )


def region_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("region").agg(*line_parts()).select(
        "region",
        total("revenue").alias("total_revenue"),
        quantity_total().alias("total_qty"),
        line_count().alias("line_count"),
    )


def category_trend(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("month", "category").agg(*line_parts()).select(
        "month",
        "category",
        total("revenue").alias("total_revenue"),
        quantity_total().alias("total_units"),
    )


def customer_orders_approx(cleaned: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct orders (HyperLogLog sketches, so redeliveries do not
    count twice) and exact revenue per customer email.

    A sketch grows with a customer's orders up to a fixed size. Most customers
    have few, so their state stays small.
    """
    precision = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)
    return cleaned.groupBy("customer_email").agg(
        F.hll_sketch_agg("order_id", precision).alias("orders"), *line_parts()
    ).select(
        "customer_email",
        F.hll_sketch_estimate("orders").alias("approx_orders"),
        total("revenue").alias("total_revenue"),
    )


def start_running_totals(
    totals: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "30 seconds",
):
    """Keep ``totals`` (a streaming aggregation) up to date under ``changes_dir``."""

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{changes_dir}/batch={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(spark: SparkSession, changes_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest stored row of every group."""
    changes = spark.read.parquet(changes_dir)
    measures = [c for c in columns if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*measures), F.col("batch")).alias("_latest")
    )
    return latest.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in measures]).orderBy(*keys)
