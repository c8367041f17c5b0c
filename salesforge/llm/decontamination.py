"""Benchmark passages in training texts, edited copies included.

Every three words in a row of a benchmark item are a seed if they are rare in the corpus, or rarer
than half of the item's. Stretches of text around seeds are joined to the items that have the seed,
and a Smith-Waterman alignment over words scores each pair. The share of the item that the best
alignment keeps tells a copy from a chance likeness.

Null and empty texts and items match nothing. An item of one or two words is one seed of all its
words and is found only in a text that consists of them. Equal items are all reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function
from salesforge.llm.words import PLAIN, ngrams, split

SEED_WORDS = 3
#: A seed found in no more than this share of all texts is rare.
RARE_SHARE = 1e-4
MATCH, MISMATCH, GAP = 2, -1, -1
#: Least score of a copy, as a share of the item's alignment with itself.
LEAST_SHARE = 0.5
_FILTER_BITS = 24


def _word_lists(text: Column) -> Column:
    def work(texts: pa.Array) -> pa.Array:
        words, rows, _ = split(texts, PLAIN)
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(words.view(np.int64)))

    return column_function(lambda: work, "array<bigint>")(text)


def _seeds(text: Column) -> Column:
    def work(texts: pa.Array) -> pa.Array:
        words, rows, _ = split(texts, PLAIN)
        seeds, rows, _ = ngrams(words, rows, SEED_WORDS, whole=True)
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(seeds.view(np.int64)))

    return column_function(lambda: work, "array<bigint>")(text)


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bit table of fixed size, 2 MB, that has a bit for every seed; a later join drops false hits."""
    slot = F.shiftrightunsigned("seed", 64 - _FILTER_BITS)
    found = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(shiftrightunsigned(seed, 40) & 63))")).alias("bits")).toPandas()
    table = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    table[found["at"]] = found["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _hits(text: Column, table: np.ndarray) -> Column:
    """The distinct seeds of a text that the bit table may hold."""
    packed = np.packbits(table)

    def make():
        bits = np.unpackbits(packed).astype(bool)

        def work(texts: pa.Array) -> pa.Array:
            words, rows, _ = split(texts, PLAIN)
            seeds, rows, _ = ngrams(words, rows, SEED_WORDS, whole=True)
            at = np.flatnonzero(bits[seeds >> np.uint64(64 - _FILTER_BITS)])
            own = np.searchsorted(at, rows)
            found = seeds[at].view(np.int64)
            return pa.array([np.unique(found[a:b]) for a, b in zip(own, own[1:])], pa.list_(pa.int64()))

        return work

    return column_function(make, "array<bigint>")(text)


STRETCHES = "array<struct<start:int,words:array<bigint>,seeds:array<bigint>>>"


def _stretches(text: Column, table: np.ndarray, margin: int) -> Column:
    """The words around possible seeds, `margin` to each side; overlapping stretches are one."""
    packed = np.packbits(table)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))]))

    def make():
        bits = np.unpackbits(packed).astype(bool)

        def work(texts: pa.Array) -> pa.Array:
            words, rows, _ = split(texts, PLAIN)
            seeds, seed_rows, first = ngrams(words, rows, SEED_WORDS, whole=True)
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            hits = np.flatnonzero(bits[seeds >> np.uint64(64 - _FILTER_BITS)])
            if len(hits):
                row = np.searchsorted(seed_rows, hits, "right") - 1
                cuts = np.flatnonzero((np.diff(first[hits]) > 2 * margin) | (np.diff(row) > 0)) + 1
                for own, i in zip(np.split(hits, cuts), row[np.concatenate([[0], cuts])]):
                    low = max(rows[i], first[own[0]] - margin)
                    high = min(rows[i + 1], first[own[-1]] + SEED_WORDS + margin)
                    out[i].append({"start": low - rows[i], "words": words[low:high].view(np.int64), "seeds": np.unique(seeds[own].view(np.int64))})
            return pa.array(out, kind)

        return work

    return column_function(make, STRETCHES)(text)


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of an item in a text: its score, and the text's words from start to end (exclusive)."""
    gaps = -GAP * np.arange(len(text) + 1)

    def best(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
        row, top, end = np.zeros(len(text) + 1, np.int64), 0, 0
        slope = gaps[: len(row)]
        for word in item:
            down = row + GAP
            down[1:] = np.maximum(down[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
            row = np.maximum(np.maximum.accumulate(np.maximum(down, 0) + slope) - slope, 0)
            if (own := int(row.argmax())) and row[own] > top:
                top, end = int(row[own]), own
        return top, end

    score, end = best(text, item)
    _, back = best(text[:end][::-1], item[::-1])
    return score, end - back, end


def _aligned(pair: Column) -> Column:
    kind = pa.struct([("share", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])

    def work(pairs: pa.Array) -> pa.Array:
        out = []
        for text, item in zip(pairs.field("words"), pairs.field("item_words")):
            text, item = (x.values.to_numpy(zero_copy_only=False) for x in (text, item))
            score, start, end = align(text, item)
            out.append({"share": score / (MATCH * len(item)), "first_word": start, "last_word": end - 1})
        return pa.array(out, kind)

    return column_function(lambda: work, "struct<share:double,first_word:int,last_word:int>")(pair)


def find_copies(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text", least: float = LEAST_SHARE) -> DataFrame:
    """One row for each text and item that it copies: both keys, the kept share of the item, first and last word of the copy."""
    docs = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("item"), _word_lists(F.col(text)).alias("item_words"), _seeds(F.col(text)).alias("seeds")).where(F.size("item_words") > 0)
    seeds = items.select("item", F.explode(F.array_distinct("seeds")).alias("seed"))
    total, margin = docs.count(), items.agg(F.max(F.size("item_words"))).first()[0] or 0
    counted = docs.select(F.explode(_hits(F.col("text"), _filter_of(seeds))).alias("seed")).groupBy("seed").count()
    ranked = seeds.join(counted, "seed", "left").withColumn("place", F.percent_rank().over(Window.partitionBy("item").orderBy(F.coalesce("count", F.lit(0)))))
    rare = ranked.where((F.coalesce("count", F.lit(0)) <= RARE_SHARE * total) | (F.col("place") <= 0.5)).select("item", "seed").checkpoint()
    near = docs.select("doc", F.explode(_stretches(F.col("text"), _filter_of(rare), margin)).alias("at")).select("doc", "at.*")
    pairs = near.withColumn("seed", F.explode("seeds")).join(rare, "seed").groupBy("doc", "start", "item", F.xxhash64("words")).agg(F.first("words").alias("words"))
    found = pairs.join(items.select("item", "item_words"), "item").withColumn("at", _aligned(F.struct("words", "item_words")))
    found = found.select("doc", "item", F.col("at.share").alias("share"), (F.col("start") + F.col("at.first_word")).alias("first_word"), (F.col("start") + F.col("at.last_word")).alias("last_word"))
    best = found.where(F.col("share") >= least).groupBy("doc", "item").agg(F.max(F.struct("share", -F.col("first_word"), "last_word")).alias("best"))
    return best.select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), F.col("best.share").alias("share"), (-F.col("best.col2")).alias("first_word"), F.col("best.last_word").alias("last_word"))
