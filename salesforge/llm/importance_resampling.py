"""Quality selection by importance resampling.

Two hashed n-gram models are counted, one of good texts and one of all texts. A text's weight is the
logarithm of how much likelier the first model makes it. Gumbel noise on the weights and a cut at
the k-th largest sum draw k texts without replacement, in proportion to their weights.

Null and empty texts have weight 0. Equal weights are told apart by noise from the key, then by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function, slices
from salesforge.llm.words import SPACED, ngrams, split

#: Hashed word and word-pair features.
BITS = 16
#: Texts counted on top for every feature, spread as in the model of all texts.
SMOOTH = 1.0
BINS = 4096


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and the text of each."""
    words, rows, _ = split(texts, SPACED)
    pairs, pair_rows, _ = ngrams(words, rows, 2)
    both = (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    return both, np.concatenate([np.repeat(np.arange(len(texts)), np.diff(x)) for x in (rows, pair_rows)])


def ratios(texts: DataFrame, text: str = "text", good: str = "good") -> np.ndarray:
    """For each feature the logarithm of its share in good texts over its share in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BITS))
        for batch in batches:
            marks = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
            at = 0
            for part in slices(batch["text"]):
                found, row = features(part)
                sums[0] += np.bincount(found, minlength=1 << BITS)
                sums[1] += np.bincount(found[marks[at + row]], minlength=1 << BITS)
                at += len(part)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(x[used]) for x in sums)], ["feature", "total", "good"])

    own = texts.select(F.col(text).alias("text"), F.col(good).alias("good")).mapInArrow(count, "feature int, total double, good double")
    sums = own.groupBy("feature").agg(F.sum("total").alias("total"), F.sum("good").alias("good")).toPandas()  # 2 ** BITS rows at most
    every, chosen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    every[sums["feature"]], chosen[sums["feature"]] = sums["total"], sums["good"]
    if not chosen.sum():
        return np.zeros(1 << BITS)
    share = (every + 1) / (every + 1).sum()
    smooth = SMOOTH * len(every)
    return np.log((chosen + smooth * share) / (chosen.sum() + smooth)) - np.log(share)


def log_weight(text: Column, table: np.ndarray) -> Column:
    """The logarithm of how much likelier a text is under the model of good texts."""

    def make():
        def work(texts: pa.Array) -> pa.Array:
            found, row = features(texts)
            return pa.array(np.bincount(row, table[found], len(texts)).astype(np.float64))

        return work

    return column_function(make, "double")(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Gumbel noise that depends on a key and a seed only."""
    even = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(even))


def largest(rows: DataFrame, value: str, key: str, count: int) -> DataFrame:
    """The `count` rows with the largest finite values, ties by key, without sorting all rows in one place.

    Counts in equal bins narrow the cut down until few rows are left to order. Read from storage:
    the rows are scanned a few times.
    """
    low, high, total = rows.agg(F.min(value), F.max(value), F.count(F.lit(1))).first()
    if count >= total:
        return rows
    if count <= 0:
        return rows.limit(0)
    inside, left, held = F.lit(True), count, total
    while held > BINS and high > low:
        width = (high - low) / BINS
        bin_of = F.least(F.floor((F.col(value) - low) / width), F.lit(BINS - 1))
        bins = sorted(rows.where(inside).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)), F.min(value), F.max(value)).collect(), reverse=True)
        for _, size, bottom, top in bins:
            if size >= left:
                break
            left -= size
        if (bottom, top) == (low, high):
            break
        low, high, held = bottom, top, size
        inside = F.col(value).between(low, high)
    edge = rows.where(F.col(value).between(low, high)).orderBy(F.desc(value), key).limit(left)
    return rows.where(F.col(value) > high).unionByName(edge)
