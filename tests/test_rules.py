"""Each cleaning rule on hand-written edge cases, including the odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesforge.functions import (
    coerce_quantity,
    coerce_unit_price,
    derive_month,
    label,
    null_tokens,
    parse_sale_date,
    standardize_region,
)
from salesforge.operators.cleaning import clean_sales
from salesforge.schema import NA_TOKENS


def apply(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()]


def test_quantity(spark):
    values = ["3.7", "-3.7", " 5 ", "1e2", "1d", "1,000", "inf", None, "+2", "2\r", "9e18", "1e19", ".5", "two", "3 units", "0x10"]
    assert apply(spark, coerce_quantity, values) == [3, -3, 5, 100, 0, 0, 0, 0, 2, 2, 9000000000000000000, 0, 0, 0, 0, 0]


def test_unit_price(spark):
    values = ["-2.50", "NaN", "free", "$12.50", "1e999", " 4.25 ", None, "15%"]
    assert apply(spark, coerce_unit_price, values) == [-2.5, 0.0, 0.0, 0.0, 0.0, 4.25, 0.0, 0.0]


def test_region(spark):
    values = [" EAST ", "\twst", "Singapore", "central", "no\nrth", None, "Nowhere", "North-East",
              "Sth", "Overseas", "", " west ", "E"]
    assert apply(spark, standardize_region, values) == [
        "east", "west", "south", "unknown", "unknown", "unknown", "north", "north",
        "south", "unknown", "unknown", "west", "east",
    ]
    assert apply(spark, lambda c: standardize_region(c, legacy_nulls=True), [None, " "]) == ["north", "unknown"]


def test_label(spark):
    values = [" Home-Appliance! ", "A !", "Café", "###", None, "Home  Appliance", "Rice Cooker ™", "Linen Shirt, Womens"]
    assert apply(spark, label, values) == [
        "homeappliance", "a ", "caf", "unknown", "unknown", "home  appliance", "rice cooker ", "linen shirt womens",
    ]
    assert apply(spark, lambda c: label(c, legacy_nulls=True), [None, "--"]) == ["nan", "unknown"]


def test_dates_and_months(spark):
    values = ["2024-1-5", "2024-01-05T10:11:12", "2024/03/05", "03/05/2024", "2024-02-30", None,
              "2025-03-07 23:59:59", "07-03-2025", "07.03.2025", "2026-13-01", "2025-01-01 24:00:00",
              "2025-01-01 10:00:60", " 2025-01-01", "12025-01-01", "2025-01-01\n"]
    parsed = apply(spark, parse_sale_date, values)
    assert parsed[:4] == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12),
                          dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5)]
    assert parsed[6] == dt.datetime(2025, 3, 7, 23, 59, 59)
    assert all(p is None for i, p in enumerate(parsed) if i in (4, 5) or i >= 7)
    months = apply(spark, lambda c: derive_month(parse_sale_date(c)), values[:6])
    assert months == ["2024-01", "2024-01", "2024-03", "2024-03", "unknown", "unknown"]


def test_missing_tokens(spark):
    kept = [" ", "na ", "NONE", "Null", "n/a ", "0"]
    out = apply(spark, null_tokens, list(NA_TOKENS) + kept + [None])
    assert out == [None] * len(NA_TOKENS) + kept + [None]


@pytest.mark.parametrize(
    "discount, drop, keep_null, clip",
    [
        ("0", 20.0, 20.0, 20.0),
        ("1", 0.0, 0.0, 0.0),
        ("1.5", "dropped", "dropped", 0.0),
        ("-0.2", "dropped", "dropped", 20.0),
        (None, "dropped", None, 20.0),
        ("ten", "dropped", None, 20.0),
    ],
)
def test_discount_policies(spark, discount, drop, keep_null, clip):
    raw = spark.createDataFrame([("2", "10", discount)], "quantity string, unit_price string, discount_percent string")
    for policy, expected in (("drop", drop), ("keep_null", keep_null), ("clip", clip)):
        rows = clean_sales(raw, policy).collect()
        if expected == "dropped":
            assert rows == []
        else:
            assert len(rows) == 1 and rows[0].revenue == expected
