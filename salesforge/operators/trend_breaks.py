"""Days on which a category's sales moved to a lastingly higher or lower level.

Spark sums up the revenue of every category and day. What is left is one number for each day of the
period, so each category is cut in stretches on its own, by dynamic programming over its days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators.measures import line_measures, total

SHORTEST = 28


def cuts(levels: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First days of the stretches that fit the levels best.

    The cost of a division is the sum of squared differences from each stretch's mean, and for every cut
    the logarithm of the number of days times the mean squared change from day to day. Of equal costs the
    fewest cuts win.
    """
    days = len(levels)
    centred = levels - levels.mean()
    price = np.log(days) * np.mean(np.diff(levels) ** 2) if days > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, count, start = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0] = -price  # the first stretch needs no cut
    for end in range(min(shortest, days), days + 1):
        first = np.arange(max(end - shortest, 0) + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        whole = cost[first] + price + np.maximum(spread, 0)
        equal = np.flatnonzero(whole <= whole.min() + 1e-12 * max(squares[-1], 1e-300))
        start[end] = equal[np.argmin(count[equal])]
        cost[end], count[end] = whole[start[end]], count[start[end]] + 1
    found, end = [], days
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def category_trend_breaks(cleaned: DataFrame, first_day: dt.date, last_day: dt.date, shortest: int = SHORTEST) -> DataFrame:
    """Stretches of days, ``first_day`` to ``last_day`` in all, on which a category sold at one level, and its typical daily revenue.

    A day's level is the logarithm of its revenue; less than 1, and no sales at all, count as 1. A category without
    sales in the period is absent; a period shorter than ``shortest`` days is one stretch.
    """
    count = (last_day - first_day).days + 1

    def divide(sales: pd.DataFrame) -> pd.DataFrame:
        levels = np.zeros(count)
        levels[sales["day"]] = np.log(np.maximum(sales["revenue"].fillna(0), 1))
        starts = cuts(levels, shortest)
        ends = [*starts[1:], count]
        day = lambda number: first_day + dt.timedelta(days=number)
        return pd.DataFrame({
            "category": sales["category"].iloc[0], "first_day": map(day, starts), "last_day": [day(end - 1) for end in ends],
            "typical_revenue": [float(np.exp(levels[a:b].mean())) for a, b in zip(starts, ends)],
        })

    day = F.datediff(F.col("sale_date").cast("date"), F.lit(first_day))
    daily = line_measures(cleaned.withColumn("day", day).where(F.col("day").between(0, count - 1)), ["category", "day"]).select("category", "day", total("revenue").alias("revenue"))
    return daily.groupBy("category").applyInPandas(divide, "category string, first_day date, last_day date, typical_revenue double")
