"""Fingerprints of whole texts that follow edit distance: order min-hash.

Every k characters in a row, numbered by how often they occurred before, get a hash. Each of many
orders picks the few smallest hashes, puts them back in text order and hashes the tuple. Two texts
agree in an element if they share the same smallest pieces in the same order, so moving text about
lowers the likeness as well as replacing it. The orders are one random order read from evenly spaced
starting points, so a text is sorted twice, however many orders there are.

Null texts count as empty. Empty texts are alike only among themselves; a text of under k characters
is one piece. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.batches import column_function
from salesforge.llm.words import mixed

PIECE_CHARS = 8
ORDERS = 128
PICKS = 2
#: Low bits of a sorted value hold the place in the text; longer texts use coarser places.
_PLACE_BITS = 24
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def fingerprint_of(text: str, piece: int = PIECE_CHARS, orders: int = ORDERS, picks: int = PICKS) -> str:
    """The fingerprint of one text: four hexadecimal digits for each order."""
    if not text:
        return "0000" * orders
    codes = np.frombuffer(text.ljust(piece, "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(codes) - piece + 1
    pieces = codes[:count].copy()
    for k in range(1, piece):
        pieces *= _STEP
        pieces += codes[k : k + count]
    shift = np.uint64(max(0, (count - 1).bit_length() - _PLACE_BITS))
    places = np.arange(count, dtype=np.uint64) >> shift
    found = np.sort((mixed(pieces) & ~_PLACES) | places)
    hashes, at = found & ~_PLACES, np.arange(count)
    repeated = np.zeros(count, bool)
    repeated[1:] = hashes[1:] == hashes[:-1]
    occurrence = (at - np.maximum.accumulate(np.where(repeated, 0, at))).astype(np.uint64)
    found = np.sort((mixed(hashes + occurrence) & ~_PLACES) | (found & _PLACES))
    begins = np.searchsorted(found, np.arange(orders, dtype=np.uint64) * np.uint64(2**64 // orders))
    least = found[(begins[:, None] + np.arange(picks)) % count]
    least = np.take_along_axis(least, np.argsort(least & _PLACES, axis=1, kind="stable"), axis=1) & ~_PLACES
    out = np.zeros(orders, np.uint64)
    for k in range(picks):
        out = mixed(out * _STEP + least[:, k])
    return (out >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: Column, piece: int = PIECE_CHARS, orders: int = ORDERS, picks: int = PICKS) -> Column:
    """The order min-hash fingerprint of a text, as a string of 4 * orders hexadecimal digits."""

    def make():
        return lambda texts: pa.array([fingerprint_of(x or "", piece, orders, picks) for x in texts.to_pylist()], pa.string())

    return column_function(make, "string")(text)


def packed(text: Column) -> Column:
    """A text compressed, so that it takes less room in a shuffle."""
    return column_function(lambda: lambda texts: pa.array([zlib.compress((x or "").encode(), 1) for x in texts.to_pylist()], pa.binary()), "binary")(text)


def with_second_half_of(text: Column, other: Column) -> Column:
    """The first half of a packed text, then as many characters of another one's start as it lacks. Null without another."""

    def edited(pair: dict) -> str | None:
        if pair["other"] is None:
            return None
        text, other = (zlib.decompress(pair[name]).decode() for name in ("text", "other"))
        half = len(text) // 2
        return text[: len(text) - half] + other[:half]

    return column_function(lambda: lambda pairs: pa.array(map(edited, pairs.to_pylist()), pa.string()), "string")(F.struct(text.alias("text"), other.alias("other")))


def likeness(left: Column, right: Column, orders: int = ORDERS) -> Column:
    """The share of equal elements of two fingerprints, from 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(orders - 1)), lambda i: F.substr(left, i * 4 + 1, F.lit(4)) == F.substr(right, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(orders))


def in_following_order(rows: DataFrame, key: str, bins: int) -> tuple[DataFrame, Window]:
    """Rows in bins by descending key, each bin closed by a copy of the row that follows it.

    Returns the rows with the columns `_bin` and `_copy`, and the window in which `lead` gives every
    row that isn't a copy the next row of the whole table, and the last row the first. Only one key
    for each bin passes through the driver. Null keys come last; equal keys follow their hash.
    """
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    cuts = rows.agg(F.percentile_approx(order, [i / bins for i in range(1, bins)], 10 * bins)).first()[0] or []
    cuts = sorted({*cuts})
    # A row's bin is the number of cuts below its key.
    binned = rows.withColumn("_bin", F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < order)) if cuts else F.lit(0))
    heads = sorted((r[0], r[1]) for r in binned.groupBy("_bin").agg(F.max(order)).collect())
    follows = {head: heads[i + 1 - len(heads)][0] for i, (_, head) in enumerate(heads)}
    pairs = [F.lit(x) for head_and_bin in follows.items() for x in head_and_bin]
    extra = F.create_map(*pairs)[order] if pairs else F.lit(None).cast("int")
    targets = F.array_compact(F.array(F.struct(F.col("_bin").alias("bin"), F.lit(False).alias("copy")), F.when(extra.isNotNull(), F.struct(extra.alias("bin"), F.lit(True).alias("copy")))))
    dealt = binned.withColumn("_to", F.explode(targets)).withColumns({"_bin": F.col("_to.bin"), "_copy": F.col("_to.copy")}).drop("_to")
    return dealt, Window.partitionBy("_bin").orderBy("_copy", order.desc(), "_tie")
