"""Importance resampling towards a target: draw the documents that read most like a set of target texts.

Every run of one to `longest` words is a feature and falls in one of a fixed number of buckets. A
bucket's gain says how much more frequent it is in the target texts than in all documents. A
document's weight is the mean gain of its features, and noise from its id makes the draw random but
repeatable.

Words are letters, digits and all characters beyond ASCII; A-Z count as a-z. Null and empty texts
and texts without words have no features and weight 0. Documents with fewer than `least_words`
words are never drawn. Documents with equal scores are taken by id, a missing id last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function, slices
from salesforge.llm.gram_table import GramTable
from salesforge.llm.words import spans

BUCKETS = 10_000
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_INSIDE = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Features:
    """The features of a slice of texts, interned, and the text that each is from."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        data, starts, ends, rows = spans(texts, _INSIDE)
        sizes = ends - starts
        # All words in lower case with a space after each, so that every run of words is one stretch of bytes.
        places = np.concatenate([[0], np.cumsum(sizes + 1)])
        joined = np.full(places[-1] + 8, 32, np.uint8)
        moved = np.repeat(places[:-1] - starts, sizes)
        inside = np.flatnonzero(_INSIDE[data])
        joined[inside + moved] = _FOLDED[data[inside]]
        self.words = np.diff(rows)
        row = np.repeat(np.arange(len(texts)), self.words)
        last = np.repeat(rows[1:], self.words)
        first = np.arange(len(starts))
        runs = [first[first + n <= last] for n in range(1, longest + 1)]
        begin = np.concatenate(runs)
        end = np.concatenate([run + n for n, run in enumerate(runs, 1)])
        self.row, self.texts = row[begin], len(texts)
        self.table = GramTable(joined, places[begin], places[end] - 1 - places[begin], buckets)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                table = Features(part, longest, buckets).table
                sums += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used])], ["bucket", "n"])

    found = texts.select(F.col(text)).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    sums = np.zeros(buckets, np.int64)
    for row in found.collect():  # a row for each bucket at most
        sums[row.bucket] = row.n
    return sums


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of a bucket's share in the target over its share in all texts, one feature added to every bucket."""
    t, s = target.astype(np.float64), every.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """A text's n_words, n_features and weight, the mean gain of its features rounded down."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def make():
        def work(texts: pa.Array) -> pa.Array:
            found = Features(texts, longest, len(gains))
            counts = np.bincount(found.row, minlength=found.texts)
            gain = gains[found.table.bucket][found.table.slots]
            sums = np.bincount(found.row, gain, found.texts).astype(np.int64)
            columns = [found.words, counts, sums // np.maximum(counts, 1)]
            return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], fields=list(kind))

        return work

    return column_function(make, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a key and a seed."""
    digits = F.substr(F.sha2(F.concat_ws(":", F.lit(seed), key.cast("string")), 256), F.lit(1), F.lit(8))
    even = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(rows: DataFrame, score: str, key: str, drawn: Column, count: int) -> DataFrame:
    """Add `rank`: 1, 2, 3... for the `count` rows of those `drawn` from that have the highest scores, else null.

    Scores are whole numbers in a range that doesn't depend on the number of rows. So the rows above a
    score are counted first, and only rows of one score are put in order together.
    """
    sizes = rows.where(drawn).groupBy(score).agg(F.count(F.lit(1)).alias("_size"))
    above = F.coalesce(F.sum("_size").over(Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A row for each score: some ten thousand at most.
    starts = sizes.select(F.col(score).alias("_score"), above.alias("_above")).where(F.col("_above") < count)
    placed = rows.withColumn("_drawn", drawn).join(F.broadcast(starts), F.col("_drawn") & (F.col(score) == F.col("_score")), "left")
    order = Window.partitionBy(score, F.col("_above").isNull(), F.when(F.col("_above").isNull(), F.xxhash64(key))).orderBy(F.asc_nulls_last(key))
    rank = (F.col("_above") + F.row_number().over(order)).cast("long")
    return placed.withColumn("rank", F.when(rank <= count, rank)).drop("_drawn", "_score", "_above")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20, key: str = "doc_id", text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """One row for each document: its key, n_features, weight, score, and its rank if it is drawn.

    `percent` of the documents with at least `least_words` words are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, text, longest, buckets))
    weighed = docs.select(F.col(key).alias("key"), weigh(F.col(text), gains, longest).alias("found")).select("key", "found.*")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed)).checkpoint()
    enough = F.col("n_words") >= least_words
    count = percent * scored.where(enough).count() // 100
    return ranked(scored, "score", "key", enough, count).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
