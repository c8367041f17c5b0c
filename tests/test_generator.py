"""Generated load data: deterministic, of the promised shapes, and cleanable."""

import os
import tempfile

from pyspark.sql import functions as F

from salesforge.operators.cleaning import clean_sales
from salesforge.sources.generator import generate_sales


def test_generated_lines(spark):
    lines = generate_sales(spark, 3000, seed=7, partitions=4)
    again = generate_sales(spark, 3000, seed=7, partitions=2)
    assert lines.count() == 3000
    assert sorted(lines.collect()) == sorted(again.collect())
    stats = lines.select(
        F.count_if(F.col("quantity") == "").alias("blank_qty"),
        F.max(F.regexp_extract("order_id", r"\d+", 0).cast("int")).alias("max_order"),
        F.countDistinct("order_id").alias("orders"),
        F.count_if(F.col("discount_percent").try_cast("double") > 1).alias("high_discount"),
        F.count_if(F.col("sale_date") == "").alias("blank_date"),
    ).collect()[0]
    assert 0 < stats.blank_qty < 3000 and stats.max_order <= 1500 and stats.orders < 3000
    assert stats.high_discount > 0 and 0 < stats.blank_date < 3000
    cleaned = clean_sales(lines).collect()
    assert all(0 <= r.discount_percent <= 1 for r in cleaned)
    assert {r.region for r in cleaned} <= {"north", "south", "east", "west"}
