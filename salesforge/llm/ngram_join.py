"""Similarity join of texts by the Jaccard likeness of their five-word shingles: a min-hash LSH forest.

Every text has a row of min-hashes in each of many prefix tries. The rows of a trie are sorted, so that
texts that share the longest prefixes stand next to each other and are compared first. The shared prefix is
shortened from there, but only for texts that aren't connected yet, down to the length at which all tries
together find a pair at the threshold with the target recall. These comparisons look at one bit of each
min-hash and give groups of texts that may be alike. All texts of a group are then compared
on their shingles, a block of texts with another at a time, which gives every link and, by the
connected texts, the classes.

Copies of one text (same 64-bit hash) are one node and are never paired. Case and punctuation don't
count. A text of one to four words is one shingle; null, empty and wordless texts are linked to
nothing but their own copies (null counts as empty). Null keys keep their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function, stored
from salesforge.llm.words import PLAIN, ngrams, split

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
TREES, DEPTH = 24, 8
#: Most rows of a trie, on average, in a block that one task compares with another block.
BLOCK_ROWS = 2048
#: Most texts and most shingles, on average, of such a block when shingles are compared.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 19


def matched_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that pairs at the threshold share in some tree with the target recall."""
    return next((d for d in range(DEPTH, 1, -1) if 1 - (1 - threshold**d) ** TREES >= recall), 1)


def _shingled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, rows, _ = split(texts, PLAIN)
    shingles, rows, _ = ngrams(words, rows, SHINGLE_WORDS, whole=True)
    return shingles, rows


def signature(text: Column) -> Column:
    """TREES * DEPTH min-hashes of four bytes each, one bit of each, and the number of shingles; nulls for a text without words."""
    kind = pa.struct([("signature", pa.binary()), ("bits", pa.list_(pa.int64())), ("size", pa.int64())])

    def make():
        random = np.random.default_rng(11)
        factors = random.integers(1, 2**31, (TREES * DEPTH, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = random.integers(0, 2**32, (TREES * DEPTH, 1), np.uint32)

        def least(shingles: np.ndarray) -> dict:
            out = np.full(TREES * DEPTH, 2**32 - 1, np.uint32)
            for at in range(0, len(shingles), 2048):
                np.minimum(out, (shingles[None, at : at + 2048] * factors ^ offsets).min(axis=1), out=out)
            # A bit from the middle: the lowest one depends on a shingle's lowest bit alone.
            return {"signature": out.tobytes(), "bits": np.packbits((out >> 12).astype(np.uint8) & 1).view(np.int64), "size": len(np.unique(shingles))}

        def work(texts: pa.Array) -> pa.Array:
            shingles, rows = _shingled(texts)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            return pa.array([least(short[a:b]) if b > a else {} for a, b in zip(rows, rows[1:])], kind)

        return work

    return column_function(make, "struct<signature:binary,bits:array<bigint>,size:bigint>")(text)


def bits_apart(threshold: float) -> float:
    """In how many bits a pair at the threshold may differ.

    Half of the min-hashes that differ have another bit. Five standard deviations are allowed for.
    """
    share, count = (1 - threshold) / 2, TREES * DEPTH
    return count * share + 5 * (count * share * (1 - share)) ** 0.5


def shingle_set(text: Column) -> Column:
    """The distinct shingles of a text as 64-bit hashes."""

    def work(texts: pa.Array) -> pa.Array:
        shingles, rows = _shingled(texts)
        return pa.array([np.unique(shingles[a:b]).view(np.int64) for a, b in zip(rows, rows[1:])], pa.list_(pa.int64()))

    return column_function(lambda: work, "array<bigint>")(text)


def merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels of connected places after linking places `left` and `right`. A label is the first place that has it."""
    while (labels[left] != labels[right]).any():
        a, b = labels[left], labels[right]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected(groups: np.ndarray, bits: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """A label for each row of a trie: rows of one group that may be alike, directly or by others, share it.

    Rows next to each other are compared first, then those further apart, unless they are connected already.
    """
    labels, at, lag = np.arange(len(groups)), np.arange(len(groups)), 0
    while len(at):
        lag += 1
        at = at[: np.searchsorted(at, len(groups) - lag)]
        at = at[groups[at] == groups[at + lag]]
        left = at[labels[at] != labels[at + lag]]
        few, many = np.minimum(sizes[left], sizes[left + lag]), np.maximum(sizes[left], sizes[left + lag])
        left = left[few >= threshold * many]
        left = left[np.bitwise_count(bits[left] ^ bits[left + lag]).sum(axis=1) <= bits_apart(threshold)]
        labels = merged(labels, left, left + lag)
    return labels


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal the texts (node) of a group into `many` blocks, with a row for each block that a text's own is compared with.

    Adds `block` (the text's own), low and high (the two blocks; a block is also compared with itself).
    """
    placed = rows.withColumn("block", F.pmod("node", "many").cast("int")).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("many") - 1)))
    return placed.withColumn("low", F.least("block", "at")).withColumn("high", F.greatest("block", "at")).drop("at", "many")


def possible_links(forest: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs (a, b) that connect all texts that may be alike."""
    taken = 4 * matched_depth(threshold, recall)

    def place(tree: Column) -> Column:
        start = tree * 4 * DEPTH + 1
        prefix, rest = F.substr("signature", start, F.lit(taken)), F.substr("signature", start + taken, F.lit(4 * DEPTH - taken))
        return F.struct(F.xxhash64(tree, prefix).alias("prefix"), rest.alias("rest"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nodes = table["node"].to_numpy()
            bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
            labels = connected(table["group"].to_numpy(), bits, table["size"].to_numpy(), threshold)
            first = nodes.copy()
            np.minimum.at(first, labels, nodes)
            linked = first[labels] != nodes
            yield pa.record_batch({"a": nodes[linked], "b": first[labels][linked]})

        open_rows = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if open_rows is None else pa.concat_tables([open_rows, pa.Table.from_batches([batch])])
            groups = table["group"].to_numpy()
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield from links(table.slice(0, whole))
            open_rows = table.slice(whole)
        if open_rows is not None and len(open_rows):
            yield from links(open_rows)

    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), place)
    entries = forest.select("node", "bits", "size", F.explode(trees).alias("place")).select("node", "bits", "size", "place.*")
    large = entries.groupBy("prefix").count().where(F.col("count") > BLOCK_ROWS)
    large = stored(large.select("prefix", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("many")))
    placed = _in_blocks(entries.join(large, "prefix", "left").withColumn("many", F.coalesce("many", F.lit(1))))
    placed = placed.select(F.xxhash64("prefix", "low", "high").alias("group"), "rest", "node", "bits", "size")
    return placed.repartition("group").sortWithinPartitions("group", "rest").mapInArrow(work, "a long, b long").distinct()


def alike(sets: pa.ListArray, first: int, threshold: float) -> np.ndarray:
    """Whether each of the `first` sets is alike enough to each of the others, or to each other one of them if there are no others."""
    sizes = np.diff(sets.offsets.to_numpy())
    _, columns, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = counts > 1
    rows, kept = np.repeat(np.arange(len(sets)), sizes), common[columns]
    rows, columns = rows[kept], (np.cumsum(common) - 1)[columns[kept]]
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]
    second = first if first < len(sets) else 0
    shared = np.zeros((first, len(sets) - second), np.float32)
    for at in range(0, np.count_nonzero(common), 2048):
        low, high = np.searchsorted(columns, [at, at + 2048])
        table = np.zeros((len(sets), columns[high - 1] - at + 1), np.float32)
        table[rows[low:high], columns[low:high] - at] = 1
        shared += table[:first] @ table[second:].T
    found = shared / (sizes[:first, None] + sizes[None, second:] - shared.astype(np.float64)) >= threshold
    if not second:
        np.fill_diagonal(found, False)
    return found


def links_of(found: np.ndarray, nodes: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text its number of links and the least text that it's connected to. `found` is what `alike` gives."""
    second = first if first < len(nodes) else 0
    left, right = np.nonzero(found)
    counts = np.bincount(left, minlength=len(nodes)) + (np.bincount(right + second, minlength=len(nodes)) if second else 0)
    labels = merged(np.arange(len(nodes)), left, right + second)
    least = nodes.copy()
    np.minimum.at(least, labels, nodes)
    return counts, least[labels]


def compared(groups: DataFrame, forest: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Compare all texts of each group (node, part) on their shingles.

    A text that is alike others has a row for each block that it was compared with: node, n_links and `least`, the least
    text that it's connected to there.
    """

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, nodes = table["block"].to_numpy(), table["node"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        first = int(np.searchsorted(blocks, low, "right"))
        if low < high and first in (0, len(blocks)):
            return kind.empty_table()
        counts, least = links_of(alike(table["set"].combine_chunks(), first, threshold), nodes, first)
        linked = counts > 0
        return pa.table([nodes[linked], counts[linked], least[linked]], schema=kind)

    kind = pa.schema([("node", pa.int64()), ("n_links", pa.int64()), ("least", pa.int64())])
    many = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("many")
    blocks = groups.join(forest.select("node", "size"), "node").groupBy("part").agg(many)
    placed = _in_blocks(groups.join(blocks, "part"))
    sets = texts.join(groups, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).select("node", shingle_set(F.col("text")).alias("set"))
    return placed.join(sets, "node").groupBy("part", "low", "high").applyInArrow(work, "node long, n_links long, least long")


def components(links: DataFrame) -> DataFrame:
    """Columns node and part: the smallest node that a node is connected to. Nodes without links are absent."""
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    parts = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("part")))
    while True:
        seen = edges.join(parts, edges.b == parts.node).groupBy("a").agg(F.min("part").alias("seen"))
        nearer = parts.join(seen, parts.node == seen.a).select("node", F.least("part", "seen").alias("part"), F.col("part").alias("old"))
        onward = parts.select(F.col("node").alias("part"), F.col("part").alias("next"))
        following = stored(nearer.join(onward, "part").select("node", F.col("next").alias("part"), (F.col("next") != F.col("old")).alias("moved")))
        parts = following.select("node", "part")
        if following.where("moved").isEmpty():
            return parts


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row for each row of `docs`: its key, `class_id` (the least key of its class), `n_links`
    (other texts that it is alike), `n_copies` (rows with the same text),
    `text_hash`, and `leads`: whether this is the one text of its class to keep, with the least key."""
    texts = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    signed = texts.select("node", signature(F.col("text")).alias("at")).select("node", "at.*").where("signature is not null")
    forest = stored(signed.dropDuplicates(["node"]))

    found = stored(compared(components(possible_links(forest, threshold, recall)), forest, texts, threshold))
    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    degrees = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    keys = stored(texts.select("doc", "node"))
    members = keys.groupBy("node").agg(F.min("doc").alias("least"), F.count(F.lit(1)).alias("n_copies"))
    nodes = stored(members.join(classes, "node", "left").join(degrees, "node", "left").withColumn("part", F.coalesce("part", "node")))
    # A text whose rows have no key comes last, so that a class without any key still has a leading text.
    first = F.min(F.struct(F.col("least").isNull().alias("unkeyed"), "least", "node"))
    known = nodes.join(nodes.groupBy("part").agg(first.alias("first")), "part").select("node", "first", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    leads = (F.col("node") == F.col("first.node")) & F.col("doc").eqNullSafe(F.col("first.least"))
    rows = keys.join(known, "node")
    return rows.select(F.col("doc").alias(key), F.col("first.least").alias("class_id"), "n_links", "n_copies", F.col("node").alias("text_hash"), leads.alias("leads"))
