"""Dirty sales lines for load tests, generated in parallel from ``spark.range``.

Each value is drawn from a seeded hash of the row id and a per-column salt,
so any number of rows is produced without a driver-side loop and the same
seed always gives the same data.  The mix follows the shapes the cleaner has
to handle: missing values, out-of-range quantities and discounts, order ids
repeating across lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.schema import RAW_COLUMNS

# Product names, categories and regions of the generated lines.
PRODUCTS = ("Desk lamp", "Garden hose", "Tea kettle", "Rain jacket", "Chess set", "Bike pump", "Notebook")
CATEGORIES = ("home & garden", "outdoor", "Games", "stationery")
REGIONS = ("north", "SOUTH", "East", "west")


def _draw(salt: int, seed: int) -> Column:
    """A non-negative pseudo-random 63-bit integer per row."""
    return F.abs(F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))) % F.lit(2**62)


def _pick(values, salt: int, seed: int) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(salt, seed) % len(values) + 1).cast("int"))


def _uniform(low: float, high: float, salt: int, seed: int) -> Column:
    fraction = (_draw(salt, seed) % F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)
    return F.lit(low) + fraction * F.lit(high - low)


def _integer(low: int, high: int, salt: int, seed: int) -> Column:
    return (F.lit(low) + _draw(salt, seed) % F.lit(high - low + 1)).cast("bigint")


def generate_sales(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    end_date: str = "2026-12-31",
    partitions: int | None = None,
    units: tuple[int, int] = (-2, 24),
    prices: tuple[float, float] = (1.5, 420.0),
    discounts: tuple[float, float] = (-0.1, 1.3),
) -> DataFrame:
    """``rows`` raw sales lines as nine text columns.

    * ``order_id``: ``ORD`` and a number in 1..rows/2, so ids repeat;
    * ``product_name``, ``category`` (independent of the product), ``region``;
    * ``quantity``, ``unit_price`` and ``discount_percent``: evenly within
      ``units``, ``prices`` and ``discounts``, or blank;
    * ``sale_date``: an ISO date within two years before ``end_date``, or blank;
    * ``customer_email``: an address, or blank.
    """
    ids = spark.range(0, rows, numPartitions=partitions)
    last = dt.date.fromisoformat(end_date)

    def either(value: Column, salt: int) -> Column:
        return F.when(_draw(salt, seed) % 2 == 0, value).otherwise(F.lit(""))

    order_count = max(rows // 2, 1)
    sale_day = F.date_sub(F.lit(last), _integer(0, 729, 11, seed).cast("int"))
    return ids.select(
        F.concat(F.lit("ORD"), (_draw(1, seed) % order_count + 1).cast("string")).alias("order_id"),
        _pick(PRODUCTS, 2, seed).alias("product_name"),
        _pick(CATEGORIES, 3, seed).alias("category"),
        either(_integer(*units, 4, seed).cast("string"), 6).alias("quantity"),
        either(F.format_string("%.2f", _uniform(*prices, 7, seed)), 8).alias("unit_price"),
        either(F.format_string("%.2f", _uniform(*discounts, 9, seed)), 12).alias("discount_percent"),
        _pick(REGIONS, 13, seed).alias("region"),
        either(F.date_format(sale_day, "yyyy-MM-dd"), 14).alias("sale_date"),
        either(F.concat(F.lit("customer"), (_draw(15, seed) % F.lit(max(rows // 4, 1))).cast("string"),
                        F.lit("@example.com")), 16).alias("customer_email"),
    ).select(*RAW_COLUMNS)


def write_sales_csv(lines: DataFrame, folder: str) -> None:
    """Write generated lines as headed CSV files into a new folder (blank fields stay empty)."""
    (
        lines.write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(folder)
    )
