"""Side-by-side row counts and revenue of two cleaned datasets per month and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators.measures import line_count, line_measures, total


def _side(rows: DataFrame, name: str) -> DataFrame:
    return line_measures(rows, ["month", "region"]).select(
        "month",
        "region",
        line_count().alias(f"{name}_rows"),
        total("revenue").alias(f"{name}_revenue"),
    )


def batch_stream_parity(batch_rows: DataFrame, stream_rows: DataFrame) -> DataFrame:
    """One row per (month, region) present on either side: row counts and
    revenue of the batch and the streamed results (a missing side counts 0
    rows and NULL revenue).  Both sides are aggregated before the join."""
    joined = _side(batch_rows, "batch").join(_side(stream_rows, "stream"), ["month", "region"], "full")
    return joined.select(
        "month",
        "region",
        F.coalesce("batch_rows", F.lit(0)).cast("bigint").alias("batch_rows"),
        F.coalesce("stream_rows", F.lit(0)).cast("bigint").alias("stream_rows"),
        "batch_revenue",
        "stream_revenue",
    ).orderBy("month", "region")
