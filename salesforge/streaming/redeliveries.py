"""Sales messages that were delivered again counted once.

A producer that isn't sure whether a message arrived sends it again: the same bytes, a little later,
perhaps to another partition. Messages of a topic with equal values are one sale as long as each was
published at most an hour after the one before it; equal values further apart are sales of their own.

The stream keeps the chains of equal values in its state, so messages may come in any order. Only the
first message of a chain is passed on. If a later message turns out to link two chains, the second
sale is withdrawn: a row that says so is added to the stored sales, and ``counted_sales`` leaves both out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesforge.operators.cleaning import clean_sales
from salesforge.operators.records import decoded_rows, drop_header_rows, with_decoded
from salesforge.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, PARTITION_COLUMNS
from salesforge.streaming.etl import clustered

HOUR = 3600 * 1_000_000
#: A sale is known by its first message's place in the topic.
SALE = ("topic", "partition", "offset")
_CHAIN = ["hash_a", "hash_b", "first", "last", "partition", "offset"]
#: The same of a message, which begins and ends at one time.
_MESSAGE = ["hash_a", "hash_b", "at", "at", "partition", "offset"]


def _firsts(groups: np.ndarray) -> np.ndarray:
    """Where each group begins in an array whose equal elements are neighbours."""
    return np.diff(groups, prepend=-1) != 0


def link(chains: np.ndarray, messages: np.ndarray, gap: int = HOUR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chains of equal values after some messages, and what to pass on.

    Both arrays have a row for each chain or message and the columns ``_CHAIN``; times are microseconds,
    and a message's ``first`` and ``last`` are alike. Returned are the chains, the numbers of the messages
    that begin a sale, the chains withdrawn, and for each of these the number of a message with its value.
    This runs for many small groups, so it takes whole arrays and no data frames.
    """
    every = np.concatenate([messages, chains])
    known = np.arange(len(every)) >= len(messages)
    hash_a, hash_b, first, _, partition, offset = every.T
    order = np.lexsort((offset, partition, known, first, hash_b, hash_a))
    every, known = every[order], known[order]
    hash_a, hash_b, first, last = every.T[:4]
    value = np.cumsum(np.append(True, (np.diff(hash_a) != 0) | (np.diff(hash_b) != 0)))
    # The latest time so far of each value: as ranks, with those of a later value above all earlier ones.
    times, rank = np.unique(last, return_inverse=True)
    reach = times[np.maximum.accumulate(value * len(times) + rank) % len(times)]
    begins = np.append(True, (np.diff(value) != 0) | (first[1:] > reach[:-1] + gap))
    starts, chain = np.flatnonzero(begins), np.cumsum(begins) - 1
    # The sale that was passed on first stands for the chain; without one, the earliest message does.
    old, new = np.flatnonzero(known), np.flatnonzero(~known)
    leads = _firsts(chain[old])
    lead = starts.copy()
    lead[chain[old[leads]]] = old[leads]
    after = every[lead]
    after[:, 2], after[:, 3] = first[starts], np.maximum.reduceat(last, starts)
    others = old[~leads]
    # A message links chains. Those that only a larger gap than before brings together have none and stay sold.
    others = others[np.isin(chain[others], chain[new])]
    carriers = new[np.searchsorted(chain[new], chain[others])]
    return after, order[lead[~known[lead]]], every[others], order[carriers]


def without_redeliveries(records: DataFrame, gap: int = HOUR, buckets: int = 4096, forget_after: int | None = None) -> DataFrame:
    """A stream of topic records as ``value``, the sale's ``topic``, ``partition`` and ``offset``, and ``withdrawn``.

    The state holds 48 bytes for each chain, in ``buckets`` groups for each topic. ``forget_after``
    (microseconds) drops chains that ended so long before the newest message of their group: a value
    that comes again after that counts again, but no sale is lost. Records without a value are left out.
    """

    def work(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(_CHAIN))
        messages = pd.concat(frames, ignore_index=True)
        chains, sold, withdrawn, carriers = link(held, messages[_MESSAGE].to_numpy(np.int64), gap)
        if forget_after is not None:
            chains = chains[chains[:, 3] >= chains[:, 3].max() - forget_after]
        state.update((chains.tobytes(),))
        place = np.concatenate([messages[["partition", "offset"]].to_numpy(np.int64)[sold], withdrawn[:, 4:]])
        values = messages["value"].to_numpy()[np.concatenate([sold, carriers])]
        yield pd.DataFrame({"value": values, "topic": key[0], "partition": place[:, 0], "offset": place[:, 1], "withdrawn": np.arange(len(place)) >= len(sold)})

    value = F.col("value")
    keyed = records.where(value.isNotNull()).select(
        "topic", F.pmod(F.xxhash64(value), F.lit(buckets)).alias("bucket"), "value", F.col("partition").cast("long"), "offset",
        F.xxhash64(value, F.lit(1)).alias("hash_a"), F.xxhash64(F.lit(2), value).alias("hash_b"), F.coalesce(F.unix_micros("timestamp"), F.lit(0)).alias("at"),
    )
    return keyed.groupBy("topic", "bucket").applyInPandasWithState(
        work, "value binary, topic string, partition bigint, offset bigint, withdrawn boolean", "chains binary", "append", GroupStateTimeout.NoTimeout
    )


def start_counted_sales(records: DataFrame, output_dir: str, checkpoint_dir: str, policy: str = "keep_null", available_now: bool = False, processing_time: str = "30 seconds", **options) -> StreamingQuery:
    """Append cleaned sales, each counted once, to Parquet by month and region; ``counted_sales`` reads them."""
    known = (*SALE, "withdrawn")
    rows = drop_header_rows(decoded_rows(with_decoded(without_redeliveries(records, **options)), keep=known))
    writer = (
        clustered(clean_sales(rows, policy, keep=known))
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def counted_sales(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The stored sales without those withdrawn since, columns as in the cleaned dataset."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEANED_SCHEMA)
    rows = spark.read.schema(f"topic string, partition bigint, offset bigint, withdrawn boolean, {fields}").parquet(dataset_dir)
    withdrawn = rows.where("withdrawn").select(*SALE)
    return rows.where("not withdrawn").join(withdrawn, [*SALE], "left_anti").select(*CLEANED_COLUMNS)
