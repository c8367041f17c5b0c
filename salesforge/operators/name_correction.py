"""Misspelled product names and the names they stand for.

If the right name is cut in one more piece than there may be changes, one of the pieces stands unchanged in
the misspelled name, near its old place. So names meet by such pieces instead of all pairs being compared.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.operators.measures import line_count, line_measures, total
from salesforge.schema import UNKNOWN
from salesforge.session import checkpointed

MOST_CHANGES = 2
#: How many times more lines the right name has.
RATIO = 10


def _pieces(name: Column, digits: Column, changes: int, shift: int) -> Column:
    """Hashes of the pieces that a name up to ``shift`` characters longer or shorter may have in common with this one."""
    keys = []
    for more, number, move in itertools.product(range(-shift, shift + 1), range(changes + 1), range(-shift, shift + 1)):
        length = F.length(name) + more
        cut = lambda k: F.floor(k * length / (changes + 1)).cast("int")
        begin, size = cut(number) + move, cut(number + 1) - cut(number)
        inside = (size > 0) & (begin >= 0) & (begin + size <= F.length(name))
        keys.append(F.when(inside, F.xxhash64(length, F.lit(number), F.substr(name, begin + 1, size), digits)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def misspellings(names: DataFrame, ratio: int = RATIO, changes: int = MOST_CHANGES) -> DataFrame:
    """``product_name`` and ``better``, the name it misspells, from ``product_name`` and ``line_count``.

    The right name has at least ``ratio`` times the lines, the same digits in the same order, and is at most ``changes``
    single-character changes away, and at most a quarter of the shorter name's length. Of several, the fewest changes
    count, then the most lines, then the order of the names.
    """
    # The digits are part of what must agree. Names of less than four characters allow no change.
    digits = F.regexp_replace("product_name", "[^0-9]", "").alias("digits")
    known = names.where((F.col("product_name") != UNKNOWN) & (F.length("product_name") >= 4)).select("product_name", "line_count", digits)
    pieces = lambda shift: F.explode(_pieces(F.col("product_name"), F.col("digits"), changes, shift)).alias("piece")
    right = known.where(F.col("line_count") >= ratio).select(F.col("product_name").alias("better"), F.col("line_count").alias("lines"), F.col("digits").alias("same"), pieces(0))
    met = known.select("*", pieces(changes)).join(right, "piece").where((F.col("lines") >= ratio * F.col("line_count")) & (F.col("digits") == F.col("same")))
    apart = F.levenshtein("product_name", "better")
    near = met.select("product_name", "better", "lines").distinct().withColumn("changes", apart)
    near = near.where((F.col("changes") <= changes) & (4 * F.col("changes") <= F.least(F.length("product_name"), F.length("better"))))
    best = F.min(F.struct("changes", (-F.col("lines")).alias("fewer"), "better")).alias("best")
    return near.groupBy("product_name").agg(best).select("product_name", "best.better")


def correct_product_names(cleaned: DataFrame, ratio: int = RATIO, changes: int = MOST_CHANGES) -> DataFrame:
    """Lines and revenue of every product name, and its ``main_name``: the name that it misspells, directly or by another, or itself."""
    names = checkpointed(line_measures(cleaned, ["product_name"]).select("product_name", line_count().alias("line_count"), total("revenue").alias("total_revenue")))
    links = checkpointed(misspellings(names, ratio, changes))
    # A right name can be a misspelling too. Each step doubles the way followed, and lines grow tenfold on it.
    while True:
        further = links.select(F.col("product_name").alias("better"), F.col("better").alias("next"))
        followed = checkpointed(links.join(further, "better", "left"))
        if followed.where("next is not null").isEmpty():
            break
        links = followed.select("product_name", F.coalesce("next", "better").alias("better"))
    return names.join(links, "product_name", "left").select("product_name", F.coalesce("better", "product_name").alias("main_name"), "line_count", "total_revenue")
