"""One large CSV file, whose quoted values may hold line breaks, read in many parts at once.

Spark cuts the file in splits at line ends, but a line end inside a quoted value ends no record. Whether
a split begins inside a quoted value follows from the number of double quotes before it. So the quotes
of every split are counted first, all splits at once. Adding the counts up in order, one number for each
split, tells how each begins. Then every split is cut in records on its own. Only the pieces of records
that cross a split's edge are brought together.

Every double quote must belong to a quoted value, as CSV writers give them; ``csv_scan`` also reads
files with stray quotes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesforge.operators.cleaning import na_token_nulls
from salesforge.schema import RAW_COLUMNS


def _joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """Lines joined to records, given the first line of each."""
    offsets = pa.array(np.append(starts, len(lines)), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, lines.cast(pa.large_string())), pa.scalar("\n", pa.large_string()))


def records_of_splits(lines: DataFrame, inside: dict[int, bool]) -> DataFrame:
    """Records of lines (``line``, ``split``), cut in each split on its own: ``text``, ``split`` and ``edge``.

    ``inside`` tells which splits begin inside a quoted value; the first line of the first one is the header
    and gives no record. ``edge`` is 0 for whole records, 1 for the
    rest of a record that began in an earlier split, 2 for a record that doesn't end in its split.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, opened, edge, header = None, None, False, 0, False

        def rows(records: pa.Array, edges: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([records.cast(pa.string()), pa.array(np.full(len(records), split)), pa.array(edges, pa.int32())], ["text", "split", "edge"])

        for batch in batches:
            splits = batch["split"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(splits)] if len(splits) else [0]
            for low, high in zip(bounds, bounds[1:]):
                if splits[low] != split:
                    if held is not None:
                        yield rows(held, np.array([edge or 2 * opened]))
                    split, held = int(splits[low]), None
                    opened = inside[split]
                    edge = int(opened)
                    header = split == min(inside)
                own = batch["line"].slice(low, high - low)
                if header:
                    own, header = own.slice(1), False
                    if not len(own):
                        continue
                quotes = pc.count_substring(own, '"').to_numpy(zero_copy_only=False)
                after = (np.cumsum(quotes) + opened) % 2 == 1
                # A line begins a record unless the one before it leaves a quoted value open.
                begins = ~np.concatenate([[opened], after[:-1]])
                begins[0] |= held is None
                opened = bool(after[-1])
                starts = np.flatnonzero(begins)
                first = starts[0] if len(starts) else len(own)
                if held is not None:
                    held = _joined(pa.concat_arrays([held.cast(pa.string()), own.slice(0, first)]), np.array([0]))
                    if first < len(own):
                        yield rows(held, np.array([edge]))
                        held, edge = None, 0
                if first < len(own):
                    records = _joined(own.slice(first), starts - first)
                    # The last record may go on in the next batch.
                    held = records.slice(len(records) - 1)
                    edges = np.zeros(len(records) - 1, np.int32)
                    if len(edges):
                        edges[0], edge = edge, 0
                        yield rows(records.slice(0, len(records) - 1), edges)
        if held is not None:
            yield rows(held, np.array([edge or 2 * opened]))

    return lines.mapInArrow(cut, "text string, split bigint, edge int")


def whole_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record of one headed CSV file, in the column ``text``."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counts = lines.groupBy("split").agg((F.sum(quotes) % 2).alias("odd")).orderBy("split").collect()  # one row for each split
    before = np.cumsum([0, *(row.odd for row in counts)]) % 2 == 1
    pieces = records_of_splits(lines, {row.split: bool(opened) for row, opened in zip(counts, before)})

    # A split has two pieces of records at most, so this window is over few rows.
    in_order = Window.orderBy("split", "edge")
    torn = pieces.where("edge > 0").withColumn("record", F.count_if(F.col("edge") == 2).over(in_order))
    parts = F.array_sort(F.collect_list(F.struct("split", "edge", "text")))
    mended = torn.groupBy("record").agg(parts.alias("parts")).select(F.array_join("parts.text", "\n").alias("text"))
    return pieces.where("edge = 0").select("text").unionByName(mended)


def large_quoted_csv_scan(spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Read one large headed CSV file in many parts into text columns bound by the header's names.

    Values come as they stand, line breaks and outer white space included; then missing-value tokens
    become NULL. The result doesn't depend on where the parts meet.
    """
    options = {"quote": '"', "escape": '"'}
    names = spark.read.options(header=True, **options).csv(path).columns
    texts = whole_records(spark, path).select(F.regexp_replace("text", r"\r\z", "").alias("text")).where("text != ''")
    fields = texts.select(F.from_csv("text", ", ".join(f"c{i} string" for i in range(len(names))), options).alias("r"))
    bound = [(F.col(f"r.c{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c) for c in columns]
    return na_token_nulls(fields.select(*bound), columns)
