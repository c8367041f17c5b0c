"""Producer and consumer codecs on made-up lines and messages."""

import json

from pyspark.sql import functions as F

from salesforge.operators.records import (
    corrupt_messages,
    decode_json,
    drop_header_rows,
    encode_json,
    lines_to_records,
    unshifted_records,
    with_decoded,
)
from salesforge.schema import RAW_COLUMNS, TOPIC_RECORD_SCHEMA
from salesforge.streaming.producer import logical_lines

HEADER = ",".join(RAW_COLUMNS)


def test_lines_to_records(spark):
    # Made-up file lines: a byte-order mark, a reordered header, a quoted comma
    # the producer splits, a short line, extra pieces and an empty line.
    lines = [
        ("f1", 1, "﻿" + HEADER),
        ("f1", 2, ' ORD1,"Shirt, Womens",fashion,1,2,0,N,2025-01-01,a@b.test '),
        ("f1", 3, "ORD2,Mug,kitchen"),
        ("f1", 4, "ORD3,Mug,kitchen,1,2,0,N,2025-01-01,a@b.test,x,y"),
        ("f1", 5, ""),
        ("f2", 1, "region,order_id"),
        ("f2", 2, "East,ORD4,ignored"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r.line_no if r.file_name == "f1" else -r.line_no: r
            for r in lines_to_records(df, keep=("file_name", "line_no")).collect()}
    assert rows[1].order_id == "order_id" and rows[1].customer_email == "customer_email"
    assert rows[-1].region == "region" and rows[-1].customer_email is None
    rows = {r.order_id: r for r in rows.values()}
    shifted = rows["ORD1"]
    assert (shifted.product_name, shifted.category, shifted.customer_email) == ('"Shirt', ' Womens"', "2025-01-01")
    assert rows["ORD2"].quantity is None and rows["ORD2"].category == "kitchen"
    assert rows["ORD3"].customer_email == "a@b.test"
    assert rows[""].product_name is None
    assert rows["ORD4"].region == "East" and rows["ORD4"].product_name is None


def test_encode_then_decode_round_trip(spark):
    records = spark.createDataFrame(
        [("ORD1", "Café \"Noir\"", None, "2", "1.5", "0", "N", "2025-01-01", "x@y.test")],
        ", ".join(f"{c} string" for c in RAW_COLUMNS),
    )
    value = encode_json(records).collect()[0].value
    assert json.loads(value) == {k: v for k, v in records.collect()[0].asDict().items() if v is not None}
    messages = spark.createDataFrame(
        [(None, bytearray(value.encode()), "t", 0, 0, None, 0)], TOPIC_RECORD_SCHEMA
    )
    back = decode_json(messages).drop("partition", "offset")
    assert back.collect() == records.collect()


def test_quarantine_covers_what_does_not_decode(spark):
    # Made-up topic values: good, header echo, missing id, extra key, number,
    # truncated JSON, a heartbeat text, invalid UTF-8, a JSON array and a tombstone.
    values = [
        b'{"order_id": "ORD1", "quantity": "2"}',
        ("{" + ", ".join(f'"{c}": "{c}"' for c in RAW_COLUMNS) + "}").encode(),
        b'{"product_name": "Mug"}',
        b'{"order_id": "ORD2", "coupon": "X"}',
        b'{"order_id": "ORD3", "quantity": 4}',
        b'{"order_id": "OR',
        b"heartbeat",
        b'{"order_id": "\xff"}',
        b"[1, 2]",
        None,
    ]
    messages = spark.createDataFrame(
        [(None, None if v is None else bytearray(v), "t", 0, i, None, 0) for i, v in enumerate(values)],
        TOPIC_RECORD_SCHEMA,
    )
    good = decode_json(messages)
    bad = corrupt_messages(messages)
    assert sorted(r.offset for r in good.collect()) == [0, 1, 2, 3, 4]
    assert sorted(r.offset for r in bad.collect()) == [5, 6, 7, 8, 9]
    kept = drop_header_rows(good)
    assert sorted(r.offset for r in kept.collect()) == [0, 2, 3, 4]
    assert kept.where(F.col("offset") == 4).collect()[0].quantity == "4"
    assert kept.where(F.col("offset") == 2).collect()[0].order_id is None


def decoded(spark, values):
    rows = [(None, bytearray(v.encode()), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return {r.offset: r for r in decode_json(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()}


def test_only_one_valid_object_decodes(spark):
    # Made-up values, each with something beside one valid object.
    bad = ['{"order_id": "A"} trailing', '{"order_id": "A"}{"order_id": "B"}', '{"order_id": "A"},{"order_id": "B"}',
           "{'order_id': 'A'}", '[{"order_id": "A"}]', "null", "5", "", '"text"', '{"order_id": "A"', '{"order_id":"A"}] junk', '{"order_id":"A"}],[1', '{"order_id":"A"},{"order_id":"B"}] junk',
           *('{"quantity":%s}' % number for number in ("1.2.3", "007", "1e", "1-2", "+1", ".5", "1.", "NaN", "- 1"))]
    assert decoded(spark, bad) == {}


def test_numbers_decode_as_written(spark):
    long = "x" * 100_000
    rows = decoded(spark, ['{"quantity": 2.50, "unit_price":1e2,"region": ": 5", "category": "a\\": 7", "sale_date": true}',
                           '{"order_id": "' + long + '", "quantity": -0.0}', "{}"])
    assert (rows[0].quantity, rows[0].unit_price, rows[0].region, rows[0].category, rows[0].sale_date) == ("2.50", "1e2", ": 5", 'a": 7', "true")
    assert (rows[1].order_id, rows[1].quantity) == (long, "-0.0")
    assert rows[2].order_id is None


def test_shifted_records_are_put_right(spark):
    # A made-up record whose quoted product name was split at its comma, and one that is in order.
    rows = [("ORD1", '"Trail ""X"" Runner', ' Womens"', "shoes", "2", "9.5", "0.1", "East", "2026-01-02"),
            ("ORD2", "Mug", "kitchen", "1", "2", "0", "North", "2026-01-02", "a@b.test")]
    found = unshifted_records(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))).collect()
    assert [tuple(r) for r in found] == [("ORD1", 'Trail "X" Runner, Womens', "shoes", "2", "9.5", "0.1", "East", "2026-01-02", None)]


def test_quotes_open_a_field_only_at_its_start(spark):
    # A made-up file: a stray quote, values over several lines, and quotes that close one value and open the next.
    lines = ["a,b", 'TV 40",x', "plain,y", '"two', 'lines",z', '"one","t', 'wo","th', 'ree"', '"""q"" and', '"', "last,line"]
    whole = ["a,b", 'TV 40",x', "plain,y", '"two\nlines",z', '"one","t\nwo","th\nree"', '"""q"" and\n"', "last,line"]
    texts = [("\n".join(lines) + "\n", whole), ("\n\na\n", ["", "", "a"]), ("a", ["a"]), ("", []), ('x\ny,"open\nto the\nend\n', ["x", 'y,"open\nto the\nend\n']), ("," * 50_000 + "\nz", ["," * 50_000, "z"])]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "i int, value string")
    assert [r.found for r in frame.select("i", logical_lines(F.col("value")).alias("found")).orderBy("i").collect()] == [found for _, found in texts]


def test_same_messages_decode_without_exact_numbers(spark):
    # Values made up for the test, many of them deliberately broken.
    digits = "9" * 1500
    values = ["1", "-0", "1.50", "1e999999999", "01", "1.", "-", "+1", "NaN", ".5", "9" * 400, digits, "1." + digits,
              '"\\ud800"', '{"x": "\\ud800"}', '{"x": 1e99999}', "[1,2", "[1,01]", "tru", "null", '"\\q"', '"a\x01b"', "'x'", "5 5", "1,,"]
    rows = [(f'{{"{key}": {value}}}'.encode(),) for value in values for key in ("quantity", "other")]
    messages = spark.createDataFrame([*rows, (None,), (b"\xff",)], "value binary").coalesce(1)
    exact, fast = (
        [row._decodable for row in with_decoded(messages, exact_numbers=how).select("_decodable").collect()] for how in (True, False)
    )
    assert exact == fast and {True, False} == set(exact)
