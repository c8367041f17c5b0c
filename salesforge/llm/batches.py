"""Functions of one text column that run over Arrow batches, a bounded number of bytes at a time, and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.session import work_area

#: Bytes of text worked on at a time. A longer text is worked on alone.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column in runs of rows of at most `most` bytes, or of one row."""
    count = max(1, min(len(texts), int(len(texts) * most / max(1, texts.nbytes))))
    for at in range(0, len(texts), count):
        part = texts.slice(at, count)
        if len(part) > 1 and part.nbytes > 2 * most:
            yield from slices(part, most)
        else:
            yield part


def column_function(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable:
    """A Spark function of one column. `make` runs once in each task and gives the function of a slice."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                yield work(part)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Not deterministic as far as the optimiser knows: it then never runs the function twice for a filter.
    return F.arrow_udf(run, returns).asNondeterministic()


def unused(name: str, columns: list[str]) -> str:
    """A column name that a table doesn't have yet."""
    while name.lower() in {column.lower() for column in columns}:
        name += "_"
    return name


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written as Parquet in the shared checkpoint folder and read from there.

    Each row is worked out once, lost executors lose none, and Spark knows the table's size when it plans joins.
    """
    folder = work_area(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
