"""Lookups of orders and customers read few files. The sales are made up for the test."""

from collections import Counter

from salesforge.schema import CLEANED_SCHEMA
from salesforge.sources.lookup_store import customer_lines, order_lines, store_for_lookups


def files_read(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    plan = leaves.apply(0)
    return plan.metrics().apply("numFiles").value()


def test_lookups(spark, tmp_path):
    rows = [(order, "mug", "home", 1, 2.0, 0.0, "north", None, f"c{i % 50}@b.test", "unknown", 2.0) for i in range(600) for order in [None if i % 20 == 0 else f"{'ORD' if i % 2 else 'ord'}{i % 200}"]]
    store = f"{tmp_path}/store"
    store_for_lookups(spark.createDataFrame(rows, CLEANED_SCHEMA), store, cells=8)
    every = len(list((tmp_path / "store").glob("*/*/*.parquet")))
    found = order_lines(spark, store, ["ORD7", "ORD7", "ORD8", None, "none"], cells=8)
    assert Counter(map(tuple, found.collect())) == Counter(row for row in rows if row[0] == "ORD7")
    bought = customer_lines(spark, store, ["c3@b.test"], cells=8)
    assert Counter(map(tuple, bought.collect())) == Counter(row for row in rows if row[8] == "c3@b.test")
    assert every > 40 and files_read(order_lines(spark, store, ["ORD7"], cells=8)) <= 8 and files_read(bought) <= 8
    assert order_lines(spark, store, [None], cells=8).collect() == []
