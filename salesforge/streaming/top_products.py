"""The best-selling products of a stream, in a state of fixed size however many names come.

The state is a Misra-Gries summary: at most ``size`` products with the revenue counted for them. Every
micro-batch is summed up per product and added. If that makes too many products, the revenue of the
first one too many is taken from all, and those left with nothing go. What was taken is the most that
any product can be short of, and it never exceeds all revenue divided by ``size``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesforge.sources import commits

SIZE = 4000
#: A row for each product, and one without a name for what was taken from each and for all revenue.
_SCHEMA = "product_name string, revenue double, taken double, total double"


def add_batch(cleaned: DataFrame, state: DataFrame, size: int = SIZE) -> DataFrame:
    """The state after some more cleaned sales. Sales without positive revenue don't count."""
    sold = cleaned.where("revenue > 0").groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
    every = state.where("product_name is not null").select("product_name", "revenue").unionByName(sold).groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
    top = every.orderBy(F.desc("revenue"), "product_name").limit(size + 1)
    # From here on there are `size` + 1 rows at most; the rest counts for nothing more than the last of these.
    before = state.agg(F.coalesce(F.max("taken"), F.lit(0.0)).alias("before"), F.coalesce(F.max("total"), F.lit(0.0)).alias("earlier"))
    new = sold.agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("new"))
    last = top.agg(F.when(F.count(F.lit(1)) > size, F.min("revenue")).otherwise(F.lit(0.0)).alias("last"))
    facts = F.broadcast(before.join(new).join(last))  # one row
    left = top.join(facts).select("product_name", (F.col("revenue") - F.col("last")).alias("revenue")).where("revenue > 0")
    sums = facts.select(F.lit(None).cast("string").alias("product_name"), (F.col("before") + F.col("last")).alias("taken"), (F.col("earlier") + F.col("new")).alias("total"))
    return left.unionByName(sums, allowMissingColumns=True)


def _state(spark: SparkSession, store: str, below: int | None = None) -> DataFrame:
    """The latest state, or that before a micro-batch."""
    known = [write for number, write in commits.entries(spark, store).items() if below is None or number < below]
    return spark.read.schema(_SCHEMA).parquet(commits.folder(store, "state", known[-1])) if known else spark.createDataFrame([], _SCHEMA)


def start_top_products(cleaned: DataFrame, store: str, size: int = SIZE, available_now: bool = False, processing_time: str = "30 seconds") -> StreamingQuery:
    """Keep the summary of a stream of cleaned sales up to date in ``store``, which holds the checkpoint too.

    A micro-batch that is done again after a stop counts once.
    """
    spark = cleaned.sparkSession

    def add(batch: DataFrame, number: int) -> None:
        if number in commits.entries(spark, store):
            return
        write, sales = uuid.uuid4().hex, batch.persist()
        try:
            add_batch(sales, _state(spark, store, number), size).coalesce(1).write.parquet(commits.folder(store, "state", write))
        finally:
            sales.unpersist()
        commits.commit(spark, store, number, write)

    writer = cleaned.select("product_name", "revenue").writeStream.foreachBatch(add).option("checkpointLocation", f"{store}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def top_products(spark: SparkSession, store: str, share: float = 0.01) -> DataFrame:
    """Every product that has at least ``share`` of all revenue, and the limits between which its revenue lies.

    A product that is short of the share by less than the limits are apart may be listed too.
    """
    state = _state(spark, store)
    sums = F.broadcast(state.where("product_name is null").select("taken", "total"))  # one row
    products = state.where("product_name is not null").select("product_name", F.col("revenue").alias("revenue_low")).join(sums)
    limits = products.select("product_name", "revenue_low", (F.col("revenue_low") + F.col("taken")).alias("revenue_high"), "total")
    return limits.where(F.col("revenue_high") >= share * F.col("total")).drop("total").orderBy(F.desc("revenue_high"), "product_name")
