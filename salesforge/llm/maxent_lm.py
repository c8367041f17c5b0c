"""Language-model scores of texts: a hashed maximum-entropy model with a class-factored softmax.

A word's chance is that of its class after the words before it, times its share of the class. The
classes group words by their ending and are the leaves of a binary tree: the first factor is a
softmax between two branches at every fork on the way to the class. It weighs hashed features, the
word before, the two words before and the word two places before, and is trained by gradient steps in
every task and averaged by feature. The second factor comes from the words' counts in all training texts.

Counts of the commonest words, at most COMMON of them, go to every task. The other words of a text
are joined to the full table of counts, in which none of them is frequent enough to be a hot key.

Words stand between white space, A-Z count as a-z, and every text ends with one end token. Null
texts count as empty and have just that token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function, slices
from salesforge.llm.words import SPACED, mixed, split, utf8

LEVELS = 5
CLASSES = 1 << LEVELS
#: Rows of the table of weights: hashed features, and one that always holds.
FEATURES = 1 << 15
ALWAYS = FEATURES
COMMON = 1 << 18
STEP_TOKENS = 8192
RATE = 0.3
END = np.uint64(0xE5D0F7E87)
_NAMES = [f"w{k}" for k in range(CLASSES)]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, their classes, and where each text's begin; one more entry marks the end."""
    words, rows, starts = split(texts, SPACED)
    data, _ = utf8(texts)
    # The last two bytes of a word: those before the next separator or text.
    table = SPACED[data] if len(data) else np.zeros(0, np.uint64)
    stops = np.flatnonzero(table == 0)
    nexts = np.append(starts[1:], len(data))
    if len(stops) and len(starts):
        after = np.searchsorted(stops, starts)
        nexts = np.minimum(nexts, np.where(after < len(stops), stops[np.minimum(after, len(stops) - 1)], len(data)))
    ending = table[nexts - 1] * np.uint64(3) + np.where(nexts - starts > 1, table[nexts - 2], np.uint64(0)) if len(starts) else words
    classes = 1 + (mixed(ending) % np.uint64(CLASSES - 1)).astype(np.int64)
    return np.insert(words, rows[1:], END), np.insert(classes, rows[1:], 0), rows + np.arange(len(rows))


def histories(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The three hashed features of every token, from the words before it in its text."""
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    first = np.where(place > 0, np.concatenate([[0], words[:-1]]).astype(np.uint64), np.uint64(1))
    second = np.where(place > 1, np.concatenate([[0, 0], words[:-2]]).astype(np.uint64)[: len(words)], np.uint64(1))
    found = np.stack([first * np.uint64(3), mixed(first * np.uint64(5) + second), mixed(second * np.uint64(7))], axis=1)
    return (mixed(found) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)


#: For every class the forks on its way from the root, which is fork 1, and the branch taken there, -1 or 1.
_FORKS = (np.arange(CLASSES)[:, None] + CLASSES) >> np.arange(LEVELS, 0, -1)
_BRANCHES = (((np.arange(CLASSES)[:, None] >> np.arange(LEVELS - 1, -1, -1)) & 1) * 2 - 1).astype(np.float32)


def _cells(found: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the weights of each token's features stand, at each fork on the way to its class."""
    rows = np.vstack([found.T, np.full(len(found), ALWAYS)])
    return rows[:, :, None] * CLASSES + _FORKS[classes]


def log_chances(weights: np.ndarray, found: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class's chance after its history."""
    sums = weights.reshape(-1)[_cells(found, classes)].sum(axis=0) * _BRANCHES[classes]
    return -np.logaddexp(0, -sums).sum(axis=1)


def descend(weights: np.ndarray, squares: np.ndarray, found: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step with a rate of its own for every weight."""
    weights, squares = weights.reshape(-1), squares.reshape(-1)
    cells, branches = _cells(found, classes), _BRANCHES[classes]
    own = weights[cells]
    slopes = -branches / (1 + np.exp(np.clip(own.sum(axis=0) * branches, -60, 60)))
    # Tokens that share a cell read the same sum and so write the same new weight.
    sums = np.bincount(cells.reshape(-1), np.broadcast_to(slopes, cells.shape).reshape(-1), len(weights))[cells].astype(np.float32)
    squares[cells] = total = squares[cells] + sums * sums
    weights[cells] = own - RATE * sums / np.sqrt(total + 1)


@dataclass
class Model:
    weights: np.ndarray  # FEATURES + 1 rows of a weight for each fork
    counts: DataFrame  # word, class, count
    common: np.ndarray  # hashes of the commonest words, sorted
    common_counts: np.ndarray
    class_totals: np.ndarray  # tokens and distinct tokens of each class, plus one for unseen words
    train_tokens: int
    distinct: int


def _weights(texts: DataFrame) -> np.ndarray:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((FEATURES + 1, CLASSES), np.float32)
        squares = np.zeros_like(weights)
        for batch in batches:
            for part in slices(batch["text"]):
                words, classes, rows = tokens(part)
                for at in range(0, len(words), 1 << 18):  # features of a bounded number of tokens at a time
                    low = max(0, at - 2)
                    own = np.clip(rows, low, min(len(words), at + (1 << 18))) - low
                    found = histories(words[low : at + (1 << 18)], np.unique(own))[at - low :]
                    for step in range(0, len(found), STEP_TOKENS):
                        descend(weights, squares, found[step : step + STEP_TOKENS], classes[at + step : at + step + STEP_TOKENS][: len(found) - step])
        used = np.flatnonzero(squares.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(weights[used, k]) for k in range(CLASSES))], ["feature", *_NAMES])

    learned = texts.select("text").mapInArrow(learn, "feature int, " + ", ".join(f"{x} float" for x in _NAMES))
    table = learned.groupBy("feature").agg(*(F.avg(x).alias(x) for x in _NAMES)).toArrow()  # FEATURES + 1 rows at most
    weights = np.zeros((FEATURES + 1, CLASSES), np.float32)
    weights[table["feature"].to_numpy()] = np.column_stack([table[x].to_numpy() for x in _NAMES])
    return weights


def _counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], 16 << 20):
                words, classes, _ = tokens(part)
                found, first, counts = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[first], pa.int32()), pa.array(counts, pa.int64())], ["word", "class", "count"])

    found = texts.select("text").mapInArrow(count, "word bigint, class int, count bigint")
    return found.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _least_common(counts: DataFrame) -> int:
    """The least count for which no more than COMMON words have it or a higher one, to within a twelfth."""
    step = F.floor(F.log2("count") * 8)
    least, held = 2**62, 0
    for _, words, low in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)), F.min("count")).collect(), reverse=True):  # 500 rows at most
        held += words
        if held > COMMON:
            break
        least = low
    return least


def train(texts: DataFrame, text: str = "text") -> Model:
    """Learn the counts and weights from all texts."""
    texts = texts.select(F.col(text).alias("text"))
    counts = _counts(texts).checkpoint()
    totals = np.ones((CLASSES, 2), np.int64) * [1, 0]
    for row in counts.groupBy("class").agg(F.sum("count"), F.count(F.lit(1))).collect():  # CLASSES rows at most
        totals[row[0]] = row[1] + row[2] + 1, row[2]
    distinct = int(totals[:, 1].sum())
    train_tokens = int(totals[:, 0].sum()) - distinct - CLASSES
    common = counts.where(F.col("count") >= _least_common(counts)).select("word", "count").toArrow()
    words = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Model(_weights(texts), counts, words[order], common["count"].to_numpy()[order], totals[:, 0], train_tokens, distinct)


PARTS = "struct<n_tokens:bigint,model:double,counted:double,n_known:bigint,rest:array<bigint>>"


def _parts(model: Model):
    """All of a text's score but what the counts of its less common words add."""
    kind = pa.struct([("n_tokens", pa.int64()), ("model", pa.float64()), ("counted", pa.float64()), ("n_known", pa.int64()), ("rest", pa.list_(pa.int64()))])
    weights, common, common_counts, totals = model.weights, model.common, model.common_counts, np.log10(model.class_totals)

    def work(texts: pa.Array) -> pa.Array:
        words, classes, rows = tokens(texts)
        found = histories(words, rows)
        sums = np.empty(len(words))
        for at in range(0, len(words), STEP_TOKENS):
            own = slice(at, at + STEP_TOKENS)
            sums[own] = log_chances(weights, found[own], classes[own]) / np.log(10)
        place = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
        known = common[place] == words if len(common) else np.zeros(len(words), bool)
        counted = np.where(known, np.log10(common_counts[place] + 1), 0) if len(common) else np.zeros(len(words))
        rest = np.concatenate([[0], np.cumsum(~known)])[rows]
        lists = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(words[~known].view(np.int64)))
        add = lambda values: np.add.reduceat(values, rows[:-1]) if len(texts) else values[:0]
        return pa.StructArray.from_arrays([pa.array(np.diff(rows)), pa.array(add(sums - totals[classes])), pa.array(add(counted)), pa.array(add(known.astype(np.int64))), lists], fields=list(kind))

    return column_function(lambda: work, PARTS)


def score(docs: DataFrame, model: Model, keys: list[str], text: str = "text") -> DataFrame:
    """A row for each text: its keys, n_tokens, n_known, base_score (word counts alone) and score (the model), both as log10."""
    parts = docs.select(F.struct(*keys).alias("keys"), _parts(model)(F.col(text)).alias("_parts")).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rest = parts.select("_row", F.explode("_parts.rest").alias("word")).join(model.counts.select("word", "count"), "word")
    sums = rest.groupBy("_row").agg(F.sum(F.log10(F.col("count") + 1)).alias("_sum"), F.count(F.lit(1)).alias("_known"))
    counted = F.col("_parts.counted") + F.coalesce("_sum", F.lit(0.0))
    every = float(np.log10(model.train_tokens + model.distinct + 1))
    return parts.join(sums, "_row", "left").select(
        "keys.*",
        F.col("_parts.n_tokens").alias("n_tokens"),
        (F.col("_parts.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (counted - F.col("_parts.n_tokens") * F.lit(every)).alias("base_score"),
        (counted + F.col("_parts.model")).alias("score"),
    )
