"""Customers and orders of any span of months, from small stored figures instead of the sales.

Every month has a theta sketch of its customers and one of its orders. A sketch has a fixed greatest size,
and sketches can be united and intersected. So new sales only add sketches of their own, and each question
is answered from the sketches alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesforge.schema import EMAIL_SENTINEL, UNKNOWN
from salesforge.sources import commits

#: Logarithm of the values that a sketch keeps: counts are exact up to 16,384 and then off by 0.8%, one standard error.
SIZE = 14
_SCHEMA = "month string, customers binary, orders binary"


def add_sales(cleaned: DataFrame, store: str, size: int = SIZE) -> None:
    """Add the sketches of some cleaned sales to a store. Sales without a month are left out."""
    spark, write = cleaned.sparkSession, uuid.uuid4().hex
    customer = F.when(F.col("customer_email") != EMAIL_SENTINEL, F.col("customer_email"))
    months = cleaned.where(F.col("month") != UNKNOWN).groupBy("month").agg(
        F.theta_sketch_agg(customer, F.lit(size)).alias("customers"), F.theta_sketch_agg("order_id", F.lit(size)).alias("orders")
    )
    months.write.parquet(commits.folder(store, "months", write))
    commits.commit(spark, store, max(commits.entries(spark, store), default=0) + 1, write)


def counts_by_period(spark: SparkSession, store: str, size: int = SIZE) -> DataFrame:
    """For every pair of months: about how many customers and orders they and the months between had, and how many
    customers bought in both."""
    sketches = commits.read(spark, store, "months", _SCHEMA).groupBy("month")
    months = sketches.agg(*(F.theta_union_agg(c, F.lit(size)).alias(c) for c in ("customers", "orders")))
    first = months.select(F.col("month").alias("from_month"), F.col("customers").alias("first_customers"))
    # A row for each pair of months. Each month's sketches are united with those before it.
    pairs = first.join(months.withColumnRenamed("month", "to_month"), F.col("from_month") <= F.col("to_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select(
        "from_month", "to_month",
        count(F.theta_union_agg("customers", F.lit(size)).over(so_far)).alias("approx_customers"),
        count(F.theta_union_agg("orders", F.lit(size)).over(so_far)).alias("approx_orders"),
        count(F.theta_intersection("first_customers", "customers")).alias("approx_kept_customers"),
    )
