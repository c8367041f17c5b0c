"""Exact, re-aggregatable sums for the summary tables.

Revenue and discount sums are accumulated as fixed-scale decimals, which makes
them exact for prices and discounts with few decimals and independent of how
the rows are partitioned (a double sum changes with row order).  A value the
decimal cannot hold (too large, or an overflowing sum) switches that group to
the plain double sum.  Every partial column can be summed again, so a fine
aggregate (month x region x category) rolls up to coarser summaries exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal places kept for revenue and for discount rates.
MONEY_SCALE = 18
RATE_SCALE = 10

_MEASURES = {"revenue": MONEY_SCALE, "discount_percent": RATE_SCALE}
_PREFIX = {"revenue": "_rev", "discount_percent": "_disc"}


def _line_parts(column: str, scale: int, prefix: str) -> list[Column]:
    value = F.col(column)
    dec = value.try_cast(f"decimal(38,{scale})")
    return [
        F.count(value).alias(f"{prefix}_n"),
        F.try_sum(dec).alias(f"{prefix}_dec"),
        F.count_if(value.isNotNull() & dec.isNull()).alias(f"{prefix}_bad"),
        F.sum(value).alias(f"{prefix}_dbl"),
    ]


def _rollup_parts(prefix: str) -> list[Column]:
    n, dec, bad, dbl = (F.col(f"{prefix}_{s}") for s in ("n", "dec", "bad", "dbl"))
    lost = F.when((n > 0) & dec.isNull(), 1).otherwise(0)
    return [
        F.sum(n).alias(f"{prefix}_n"),
        F.try_sum(dec).alias(f"{prefix}_dec"),
        F.sum(bad + lost).alias(f"{prefix}_bad"),
        F.sum(dbl).alias(f"{prefix}_dbl"),
    ]


def units(quantity: str | Column) -> Column:
    """Sum of whole numbers that can't overflow; cast it with ``try_cast`` in the end."""
    return F.sum((F.col(quantity) if isinstance(quantity, str) else quantity).cast("decimal(20,0)"))


def line_parts() -> list[Column]:
    """Aggregate expressions giving partial measures of cleaned lines."""
    parts = [F.count(F.lit(1)).alias("_lines"), units("quantity").alias("_qty")]
    for column, scale in _MEASURES.items():
        parts += _line_parts(column, scale, _PREFIX[column])
    return parts


def rollup_parts() -> list[Column]:
    """Aggregate expressions re-aggregating partial measures."""
    parts = [F.sum("_lines").alias("_lines"), F.sum("_qty").alias("_qty")]
    for column in _MEASURES:
        parts += _rollup_parts(_PREFIX[column])
    return parts


def line_measures(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partial measures of cleaned lines grouped by ``keys``."""
    return cleaned.groupBy(*keys).agg(*line_parts())


def rollup_measures(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate partial measures to a coarser grain."""
    return measures.groupBy(*keys).agg(*rollup_parts())


def measures_by(
    keys: Sequence[str], cleaned: DataFrame | None = None, cube: DataFrame | None = None
) -> DataFrame:
    """Partial measures at ``keys``, rolled up from ``cube`` when one is given."""
    if cube is not None:
        return rollup_measures(cube, keys)
    if cleaned is None:
        raise ValueError("need cleaned rows or a cube of partial measures")
    return line_measures(cleaned, keys)


def total(column: str) -> Column:
    """Final sum of a measure: exact decimal when possible, NULL when no value."""
    prefix = _PREFIX[column]
    n, dec, bad, dbl = (F.col(f"{prefix}_{s}") for s in ("n", "dec", "bad", "dbl"))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((bad == 0) & dec.isNotNull(), dec.cast("double"))
        .otherwise(dbl)
    )


def value_count(column: str) -> Column:
    """Number of non-null values of a measure."""
    return F.col(f"{_PREFIX[column]}_n")


def mean(column: str) -> Column:
    """Unweighted mean of the non-null values; NULL when there are none."""
    return F.try_divide(total(column), value_count(column).cast("double"))


def line_count() -> Column:
    return F.col("_lines")


def quantity_total() -> Column:
    """Units sold; NULL where they exceed the 64-bit range."""
    return F.col("_qty").try_cast("bigint")
