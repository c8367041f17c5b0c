"""Streaming routes: equal to the batch rules, and restart-safe."""

import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from salesforge.operators.cleaning import clean_sales
from salesforge.operators.records import decode_json, drop_header_rows
from salesforge.schema import RAW_COLUMNS, TOPIC_RECORD_SCHEMA
from salesforge.sources import parquet_store
from salesforge.streaming import running_totals as rt
from salesforge.streaming.etl import cleaned_messages, start_stream_etl
from salesforge.streaming.file_ingest import start_file_ingest
from salesforge.streaming.producer import folder_topic_sink, start_producer
from salesforge.streaming.sources import folder_topic_records

HEADER = ",".join(RAW_COLUMNS)


def _message(i, **fields):
    return json.dumps(fields).encode()


def _topic_file(spark, folder, name, values, first_offset):
    rows = [(None, None if v is None else bytearray(v), "shop.sales", 0, first_offset + i, None, 0)
            for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch={name}"))


# Made-up sales messages, with a header echo, an undecodable value, a missing
# discount, a blank email and a sale dated long before its arrival.
FIRST = [
    _message(0, order_id="ORD1", product_name="Mug", category="Kitchen", quantity="2",
             unit_price="5", discount_percent="0.1", region="North", sale_date="2025-03-01",
             customer_email="a@b.test"),
    json.dumps({c: c for c in RAW_COLUMNS}).encode(),
    b"heartbeat",
    _message(0, order_id="ORD2", product_name="Tea", quantity="1", unit_price="3",
             discount_percent="", region="s", sale_date="2025-03-02", customer_email=""),
]
SECOND = [
    _message(0, order_id="ORD3", product_name="Fan", quantity="1", unit_price="40",
             discount_percent="0", region="e", sale_date="2025-01-05", customer_email="c@d.test"),
]


def test_topic_to_parquet_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-etl-")
    topic = os.path.join(root, "topic")
    _topic_file(spark, topic, "a", FIRST, 0)

    def run():
        start_stream_etl(folder_topic_records(spark, topic, 1), f"{root}/out", f"{root}/bad",
                         f"{root}/ck", available_now=True).await_termination()
        return parquet_store.read_cleaned(spark, f"{root}/out"), spark.read.parquet(f"{root}/bad")

    out, bad = run()
    assert sorted(r.order_id for r in out.collect()) == ["ORD1", "ORD2"]
    ord2 = out.where("order_id = 'ORD2'").collect()[0]
    assert ord2.discount_percent is None and ord2.revenue is None
    assert ord2.customer_email == "unknown@example.com"
    assert bad.count() == 1
    out, bad = run()
    assert out.count() == 2 and bad.count() == 1
    _topic_file(spark, topic, "b", SECOND, 4)
    out, _ = run()
    assert out.count() == 3
    assert out.where("order_id = 'ORD3'").collect()[0].month == "2025-01"
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic)
    expected = clean_sales(drop_header_rows(decode_json(records)), "keep_null")
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_running_totals_restart(spark):
    root = tempfile.mkdtemp(prefix="running-")
    topic = os.path.join(root, "topic")
    _topic_file(spark, topic, "a", FIRST, 0)

    def run():
        stream = cleaned_messages(folder_topic_records(spark, topic, 1))
        rt.start_running_totals(rt.monthly_totals(stream), f"{root}/changes", f"{root}/ck",
                                available_now=True).awaitTermination()
        return rt.current_totals(spark, f"{root}/changes", ["month"],
                                 ["month", "total_revenue", "total_qty", "avg_discount", "line_count"]).collect()

    first = run()
    assert [(r.month, r.line_count, r.total_qty) for r in first] == [("2025-03", 2, 3)]
    assert first[0].total_revenue == 9.0 and first[0].avg_discount == 0.1
    assert run() == first
    _topic_file(spark, topic, "b", SECOND, 4)
    assert [(r.month, r.line_count) for r in run()] == [("2025-01", 1), ("2025-03", 2)]


def test_state_of_customers_with_few_orders_is_small(spark):
    # Made-up orders and addresses, the first thousand sent twice.
    root = tempfile.mkdtemp(prefix="running-")
    orders = [_message(i, order_id=f"O{i}", customer_email=f"c{i // 2}@example.com") for i in range(4000)]
    _topic_file(spark, f"{root}/topic", "a", orders + orders[:1000], 0)
    query = rt.start_running_totals(
        rt.customer_orders_approx(cleaned_messages(folder_topic_records(spark, f"{root}/topic"))),
        f"{root}/changes", f"{root}/ck", available_now=True)
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 2000
    assert state["memoryUsedBytes"] / 2000 < 1500
    totals = rt.current_totals(spark, f"{root}/changes", ["customer_email"], ["customer_email", "approx_orders"]).collect()
    assert len(totals) == 2000 and {r.approx_orders for r in totals} == {2}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_producer_publishes_every_line_once(spark):
    root = tempfile.mkdtemp(prefix="producer-")
    drops = os.path.join(root, "drops")
    # Made-up drop file; one quoted value holds a line break.
    _write(f"{drops}/a.csv", "﻿" + HEADER + '\nORD1,"Fan\n",home,1,2,0,n,2025-01-01,a@b.test\n\nORD2,Mug\n')

    def run():
        start_producer(spark, drops, f"{root}/ck", folder_topic_sink(f"{root}/topic", "shop.sales"),
                       available_now=True).awaitTermination()
        return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{root}/topic")

    topic = run()
    values = [json.loads(bytes(r.value)) for r in topic.collect()]
    assert len(values) == 4
    assert {v.get("order_id") for v in values} == {"order_id", "ORD1", "", "ORD2"}
    assert [v for v in values if v.get("order_id") == "ORD1"][0]["product_name"] == '"Fan\n"'
    assert topic.where(F.col("key").isNotNull()).count() == 0
    assert run().count() == 4
    # What a micro-batch leaves that is stopped before its end isn't part of the topic, for streams neither.
    written = next(name for name in os.listdir(f"{root}/topic") if name.endswith(".parquet"))
    shutil.copy(f"{root}/topic/{written}", f"{root}/topic/part-left-over.parquet")
    assert run().count() == 4
    query = (folder_topic_records(spark, f"{root}/topic").writeStream.format("parquet").option("path", f"{root}/read")
             .option("checkpointLocation", f"{root}/read-ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/read").select("partition", "offset").distinct().count() == 4 == spark.read.parquet(f"{root}/read").count()


def test_many_small_drop_files_are_one_published_batch(spark):
    root = tempfile.mkdtemp(prefix="small-files-")
    for i in range(12):
        _write(f"{root}/drops/{i}.csv", f"{HEADER}\nORD{i},Mug\n")  # made-up sales
    query = start_producer(spark, f"{root}/drops", f"{root}/ck", folder_topic_sink(f"{root}/topic", "shop.sales"), available_now=True)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [12]
    assert spark.read.parquet(f"{root}/topic").count() == 24


def test_many_small_drop_files_are_one_ingested_batch(spark):
    root = tempfile.mkdtemp(prefix="small-drops-")
    for i in range(101):
        _write(f"{root}/drops/{i}.csv", f"{HEADER}\nORD{i},Mug,kitchen,1,2,0,n,2025-03-01,a@b.test\n")  # made-up sales
    query = start_file_ingest(spark, f"{root}/drops", f"{root}/out", f"{root}/ck", available_now=True)
    query.awaitTermination()
    assert [name for name in os.listdir(f"{root}/ck/commits") if name.isdigit()] == ["0"]
    assert parquet_store.read_cleaned(spark, f"{root}/out").count() == 101


def test_ingest_command(spark):
    from salesforge.streaming.__main__ import main

    root = tempfile.mkdtemp(prefix="ingest-cli-")
    # A made-up drop file.
    _write(f"{root}/drops/a.csv", HEADER + "\nORD1,Mug,kitchen,2,5,0.1,North,2025-03-01,a@b.test\n")
    args = ["ingest", "--input-dir", f"{root}/drops", "--output-dir", f"{root}/out",
            "--checkpoint-dir", f"{root}/ck", "--once"]
    assert main(args) == 0
    rows = parquet_store.read_cleaned(spark, f"{root}/out").collect()
    assert [(r.order_id, r.month, r.region) for r in rows] == [("ORD1", "2025-03", "north")]


def test_batch_monitor(spark):
    from salesforge.streaming.monitor import read_monitor, start_stream_monitor

    root = tempfile.mkdtemp(prefix="monitor-")
    topic = os.path.join(root, "topic")
    _topic_file(spark, topic, "a", FIRST, 0)
    _topic_file(spark, topic, "b", SECOND, 4)
    start_stream_monitor(folder_topic_records(spark, topic, 1), f"{root}/monitor", f"{root}/ck",
                         available_now=True).awaitTermination()
    rows = read_monitor(spark, f"{root}/monitor").collect()
    assert [r.batch_id for r in rows] == [0, 1]
    assert sum(r.records for r in rows) == 5 and sum(r.quarantined for r in rows) == 1
    assert sum(r.header_echoes for r in rows) == 1
    assert all(r.decoded + r.quarantined == r.records for r in rows)
