"""Toxicity scores: logistic regression over hashed words, word pairs and skip pairs, trained by FTRL-proximal.

Labelled texts are dealt to shards of bounded size. Each shard runs the online updates, with a rate
of its own for every feature and an L1 penalty that leaves most weights at zero, and returns the rest.
Their mean over the shards is the model: a small table that scoring sends to every task.

Null labels are left out; null texts count as empty, and an empty text gets the score of the base
rate. Without any labelled text all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function, slices
from salesforge.llm.words import PLAIN, mixed, split

#: Hashed features: 2 ** BITS of them. The feature beyond the last is the base rate.
BITS = 22
BASE = 1 << BITS
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 8.0, 0.5
PASSES = 6
SHARD_TEXTS = 8_000
#: Labelled texts that training reads at most; beyond it an even sample by hash of the id.
MOST_LABELS = 60_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and where each text's begin; one more entry marks the end."""
    words, rows, _ = split(texts, PLAIN)
    rest = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(2, np.uint64)])
    out = np.empty((len(words), 3), np.int64)
    for k in range(3):
        own = words if k == 0 else mixed(words * np.uint64(2 * k + 1) + padded[k : k + len(words)])
        out[:, k] = np.where(rest > k, (own >> np.uint64(64 - BITS)).astype(np.int64), BASE)
    return out.reshape(-1), rows * 3


def trained(texts: list[np.ndarray], labels: list[int], passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and their weights, after online passes over texts given as distinct features."""
    z, n = np.zeros(BASE + 1, np.float32), np.zeros(BASE + 1, np.float32)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2))

    for _ in range(passes):
        for at, label in zip(texts, labels):
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            before = n[at]
            z[at] += slope - (np.sqrt(before + slope * slope) - np.sqrt(before)) / RATE * w
            n[at] = before + slope * slope
    used = np.flatnonzero(np.abs(z) > L1)
    return used, weights(used)


def train(labelled: DataFrame, text: str = "text", label: str = "label", rows: int | None = None) -> DataFrame:
    """The model: columns feature and weight. `labelled`: texts with labels 0 and 1; others are left out."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    shards = max(1, round((labelled.count() if rows is None else rows) / SHARD_TEXTS))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[np.ndarray] = []
        labels: list[int] = []
        for batch in batches:
            for part in slices(batch["text"]):
                found, at = features(part)
                texts += [np.unique(np.append(found[a:b], BASE)).astype(np.int32) for a, b in zip(at, at[1:])]
            labels += batch["label"].to_pylist()
        if texts:
            # Texts come in the order of the shuffle; a fixed order of their own makes runs repeat.
            order = sorted(range(len(texts)), key=lambda i: (mixed(texts[i][:8].astype(np.uint64)).sum(), len(texts[i])))
            used, weights = trained([texts[i] for i in order], [labels[i] for i in order])
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights, pa.float64())], ["feature", "weight"])

    dealt = labelled.repartition(shards, F.xxhash64("text"))
    return dealt.mapInArrow(shard, "feature bigint, weight double").groupBy("feature").agg((F.sum("weight") / shards).alias("weight"))


def sampled(labels: DataFrame, key: str, most: int = MOST_LABELS) -> tuple[DataFrame, int]:
    """About `most` labels at most, chosen evenly by hash of their key, and how many there are."""
    count = labels.count()
    if count > most:
        labels = labels.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * most / count))
    return labels, min(count, most)


def score(text: Column, model: DataFrame) -> Column:
    """The chance, from 0 to 1, that a text is toxic. The model has no more than 2 ** BITS + 1 weights."""
    pairs = model.where("weight != 0").toPandas()
    used, weights = pairs["feature"].to_numpy(np.int64), pairs["weight"].to_numpy(np.float32)

    def make():
        table = np.zeros(BASE + 1, np.float32)
        table[used] = weights
        base, table[BASE] = table[BASE], 0

        def work(texts: pa.Array) -> pa.Array:
            if not len(used):
                return pa.array(np.zeros(len(texts)))
            found, at = features(texts)
            counted = np.flatnonzero(table[found])
            row = np.searchsorted(at, counted, "right") - 1
            once = np.unique(row * (BASE + 1) + found[counted])
            sums = np.bincount(once // (BASE + 1), table[once % (BASE + 1)], len(texts)) + base
            return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

        return work

    return column_function(make, "double")(text)
