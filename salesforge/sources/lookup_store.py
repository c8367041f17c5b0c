"""Cleaned sales stored for lookups of single orders and customers.

The store is a grid: one side of it is a hash of the order, the other one of the customer. All lines of
an order lie in one row of its cells, nearly always in one cell, and a customer's lines in one column.
Within a cell, Bloom filters tell which blocks may hold an order or a customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.schema import CLEANED_COLUMNS, CLEANED_SCHEMA

#: Cells on each side. A cell should hold a file of a good size: raise this with the square root of the data.
CELLS = 12


def _cell(value: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(cells)).cast("int")


def store_for_lookups(cleaned: DataFrame, target_dir: str, cells: int = CELLS) -> None:
    """Write cleaned sales as a new grid of Parquet files."""
    grid = cleaned.select(*CLEANED_COLUMNS, _cell(F.col("order_id"), cells).alias("order_cell"), _cell(F.col("customer_email"), cells).alias("customer_cell"))
    # Lines without an order id, and those of a very large customer, may fill a cell; then several tasks write it.
    writer = grid.hint("rebalance", "order_cell", "customer_cell").write.partitionBy("order_cell", "customer_cell")
    bloom = {f"parquet.bloom.filter.enabled#{column}": "true" for column in ("order_id", "customer_email")}
    writer.options(**bloom).mode("errorifexists").parquet(target_dir)


def _lookup(spark: SparkSession, store_dir: str, column: str, cell: str, values: Sequence[str | None], cells: int) -> DataFrame:
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEANED_SCHEMA), "order_cell int", "customer_cell int"])
    wanted = sorted({value for value in values if value is not None})
    known = spark.createDataFrame([(value,) for value in wanted], "value string")
    places = [row.cell for row in known.select(_cell(F.col("value"), cells).alias("cell")).distinct().collect()]
    return spark.read.schema(schema).parquet(store_dir).where(F.col(cell).isin(places) & F.col(column).isin(wanted)).select(*CLEANED_COLUMNS)


def order_lines(spark: SparkSession, store_dir: str, order_ids: Sequence[str | None], cells: int = CELLS) -> DataFrame:
    """All stored lines of the given orders, compared exactly. A missing id names no order. ``cells`` is that of the store."""
    return _lookup(spark, store_dir, "order_id", "order_cell", order_ids, cells)


def customer_lines(spark: SparkSession, store_dir: str, emails: Sequence[str | None], cells: int = CELLS) -> DataFrame:
    """All stored lines of the given customers, compared exactly."""
    return _lookup(spark, store_dir, "customer_email", "customer_cell", emails, cells)
