"""Delivery reports over topic records: how late messages arrive, what they change in
months already closed, and how many are delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.functions import derive_month
from salesforge.operators.cleaning import clean_sales, na_token_nulls, with_sale_date
from salesforge.operators.records import decoded_rows, drop_header_rows, with_decoded
from salesforge.schema import UNKNOWN

_MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(messages: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per sale month of the decodable, non-header messages: messages, messages
    with a usable sale date, those published more than ``late_after_days`` days
    after it, and the longest delay in days.

    Delays are whole UTC days between the publish time and the sale day, so
    the report does not depend on the session time zone.
    """
    rows = drop_header_rows(
        decoded_rows(with_decoded(messages), keep=("partition", "offset", "timestamp"))
    )
    dated = with_sale_date(na_token_nulls(rows).select("timestamp", "sale_date"))
    publish_day = F.floor(F.unix_micros("timestamp") / F.lit(_MICROS_PER_DAY))
    sale_day = F.unix_date(F.to_date("sale_date"))
    delays = dated.select(
        derive_month(F.col("sale_date")).alias("month"),
        (publish_day - sale_day).cast("bigint").alias("delay_days"),
    )
    return (
        delays.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.count("delay_days").alias("dated_count"),
            F.count_if(F.col("delay_days") > late_after_days).alias("late_count"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .orderBy("month")
    )


def month_close_revisions(messages: DataFrame) -> DataFrame:
    """Per sale month: its lines and revenue, and those of messages published after the
    month had ended (in UTC), to show how much late data changes closed months."""
    rows = drop_header_rows(decoded_rows(with_decoded(messages), keep=("timestamp",)))
    cleaned = clean_sales(rows, "keep_null", keep=("timestamp",)).where(F.col("month") != UNKNOWN)
    publish_day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(_MICROS_PER_DAY)).cast("int"))
    late = F.date_format(publish_day, "yyyy-MM") > F.col("month")
    return cleaned.groupBy("month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("revenue").alias("total_revenue"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("revenue"))).alias("late_revenue"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, tombstones (NULL values), distinct values,
    and records repeating a value already in that partition.

    One scan and two grouping stages: (partition, value digest) with map-side
    partial counts, so a value sent many times collapses before the shuffle,
    then partition.  Values are compared by SHA-256 digest and length, so the
    shuffle carries 32 bytes per value instead of the message itself.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    per_value = messages.groupBy(
        "partition", digest.alias("_digest"), F.length("value").alias("_length")
    ).agg(F.count(F.lit(1)).alias("copies"))
    present = F.col("_digest").isNotNull()
    return (
        per_value.groupBy("partition")
        .agg(
            F.sum("copies").cast("bigint").alias("record_count"),
            F.coalesce(F.sum(F.when(~present, F.col("copies"))), F.lit(0)).cast("bigint").alias("tombstones"),
            F.count_if(present).cast("bigint").alias("distinct_values"),
            F.coalesce(F.sum(F.when(present, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("repeated_records"),
        )
        .orderBy("partition")
    )
