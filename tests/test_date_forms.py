"""Date forms chosen by the caller: the report on them and the cleaner that accepts them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesforge.functions import parse_sale_date
from salesforge.functions.dates import DATE_FORMS, date_in_form, date_in_forms
from salesforge.operators.cleaning import clean_sales, na_token_nulls
from salesforge.operators.quality import date_format_coverage
from salesforge.schema import RAW_COLUMNS


def test_lines_count_under_the_first_form_that_reads_them(spark):
    texts = ["2024-1-5", "2024-01-05", "2024-02-30", "5.1.2024", "31-12-2023", "2024-01-05 10:00:60", "2024-01-05T10:00:59", "soon", " 2024-1-5", "", None]
    rows = date_format_coverage(spark.createDataFrame([(x,) for x in texts], "sale_date string")).collect()
    day = dt.date(2024, 1, 5)
    expected = dict.fromkeys(DATE_FORMS, (0, None, None)) | {
        "yyyy-M-d": (2, day, day),
        "yyyy-M-dTHH:mm:ss": (1, day, day),
        "d.M.yyyy": (1, day, day),
        "d-M-yyyy": (1, dt.date(2023, 12, 31), dt.date(2023, 12, 31)),
        "unreadable": (4, None, None),
        "missing": (2, None, None),
    }
    assert {r.date_form: tuple(r)[1:] for r in rows} == expected


def test_first_five_forms_read_what_the_default_rule_reads(spark, data_root):
    raw = na_token_nulls(spark.read.parquet(os.path.join(data_root, "sf0.01", "sales_raw.parquet")).select("sale_date"))
    text = F.col("sale_date")
    read = raw.select(parse_sale_date(text).alias("a"), date_in_forms(text, DATE_FORMS[:5]).alias("b"))
    assert read.where("a is not null").count() > 0
    assert read.where("not (a <=> b)").isEmpty()


def test_cleaner_accepts_chosen_forms(spark):
    lines = [{**dict.fromkeys(RAW_COLUMNS, "1"), "discount_percent": "0", "sale_date": x} for x in ("5.1.2024", "2024-02-05")]
    raw = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    months = lambda **options: sorted(r.month for r in clean_sales(raw, **options).select("month").collect())
    assert months() == ["2024-02", "unknown"]
    assert months(date_forms=["d.M.yyyy"]) == ["2024-01", "unknown"]


@pytest.mark.parametrize("form", ["yyyy-MM-dd", "M/d", ""])
def test_forms_without_a_whole_date_are_refused(spark, form):
    with pytest.raises(ValueError):
        date_in_form(F.col("x"), form)
