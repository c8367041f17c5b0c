"""Totals worked out by hand, and values that once stopped or misled a job. All rows are made up for the test."""

from salesforge.functions.numbers import coerce_quantity
from salesforge.operators.cleaning import clean_sales
from salesforge.operators.file_quality import field_count
from salesforge.operators.summaries import monthly_sales_summary, region_wise_performance, sales_cube_measures, summary_reconciliation
from salesforge.schema import RAW_COLUMNS
from pyspark.sql import functions as F


def cleaned(spark, rows):
    """Lines of (quantity, price, discount, region, date)."""
    whole = [(None, "Tea kettle", "Home", q, p, d, r, day, None) for q, p, d, r, day in rows]
    return clean_sales(spark.createDataFrame(whole, ", ".join(f"{c} string" for c in RAW_COLUMNS)))


def test_monthly_and_regional_totals(spark):
    lines = cleaned(spark, [("2", "10", "0.5", "north", "2026-01-31"), ("1", "4", "0", "south", "2026-01-01"), ("3", "1", "0", "north", "no date"), ("9", "9", "1.5", "east", "2026-01-01")])
    months = {r.month: (r.total_revenue, r.total_qty, r.avg_discount) for r in monthly_sales_summary(lines).collect()}
    assert months == {"2026-01": (14.0, 3, 0.25), "unknown": (3.0, 3, 0.0)}
    assert [r.region for r in region_wise_performance(lines).collect()] == ["north", "south"]


def test_tiny_prices_add_up_and_huge_quantities_stop_nothing(spark):
    tiny = monthly_sales_summary(cleaned(spark, [("1", "0.0000004", "0", "north", "2026-01-01")] * 5)).first()
    assert abs(tiny.total_revenue - 0.000002) < 1e-15
    huge = monthly_sales_summary(cleaned(spark, [("9000000000000000000", "1", "0", "north", "2026-01-01")] * 2)).first()
    assert huge.total_qty is None and huge.total_revenue == 1.8e19


def test_quantity_beyond_the_range_is_zero(spark):
    texts = ["9223372036854775808", "9223372036854775807", " 9007199254740993 ", "-9007199254740993.9", "9e18", "1e999", "1e-999999999", "3.7"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(coerce_quantity(F.col("q"))).collect()
    assert [r[0] for r in rows] == [0, 2**63 - 1, 9007199254740993, -9007199254740993, 9 * 10**18, 0, 0, 3]


def test_a_cube_that_lacks_rows_is_found_out(spark):
    lines = cleaned(spark, [("1", "10", "0", "north", "2026-01-31"), ("1", "4", "0", "south", "2026-02-01")])
    agrees = {r.summary_name: r.agrees for r in summary_reconciliation(lines, cube=sales_cube_measures(lines.where("region = 'north'"))).collect()}
    assert agrees.pop("customer_order_summary") and len(agrees) == 4 and not any(agrees.values())


def test_long_quoted_fields_are_counted(spark):
    line = spark.createDataFrame([('a,"' + 'x, ""y"" ' * 20_000 + '",b',)], "line string")
    assert line.select(field_count(F.col("line"))).first()[0] == 3
