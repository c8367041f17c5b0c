"""The cleaning rules against plain-Python statements of the same rules, on
generated text that mixes digits, signs, separators, letters, accents and
Unicode white space."""

import calendar
import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesforge.functions import (
    coerce_quantity,
    coerce_unit_price,
    label,
    parse_sale_date,
    standardize_region,
)

WHITE = "\t\n\x0b\x0c\r \x85\xa0\u2003\u3000"
ALPHABET = "0123456789+-.eE/:T ,$%aAnNsSeEwWxyzdDfFpPIity_é™!#" + WHITE

NUMBER = re.compile(r"[ \t\n\x0b\x0c\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t\n\x0b\x0c\r]*")


def py_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def py_quantity(text):
    v = py_number(text)
    if v is None:
        return 0
    t = math.trunc(v)
    return t if -(2**63) <= t < 2**63 else 0


UNICODE_SPACES = WHITE + "\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f"


def py_strip(text):
    return text.strip(UNICODE_SPACES)


def py_label(text):
    if text is None:
        return "unknown"
    kept = re.sub(r"[^a-z0-9\s]", "", py_strip(text.lower()))
    return kept or "unknown"


def py_region(text):
    if text is None:
        return "unknown"
    s = py_strip(text.lower())
    if s == "" or "\n" in s:
        return "unknown"
    return {"n": "north", "s": "south", "e": "east", "w": "west"}.get(s[0], "unknown")


DATE_FORMS = [
    re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})"),
    re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{2}):(\d{2}):(\d{2})"),
    re.compile(r"(\d{4})/(\d{1,2})/(\d{1,2})"),
]
MONTH_FIRST = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})")


def py_date(text):
    if text is None:
        return None
    for form in DATE_FORMS:
        m = form.fullmatch(text)
        if m and "\n" not in text:
            parts = [int(p) for p in m.groups()] + [0, 0, 0]
            y, mo, d, h, mi, s = parts[:6]
            break
    else:
        m = MONTH_FIRST.fullmatch(text)
        if not m or "\n" in text:
            return None
        mo, d, y = (int(p) for p in m.groups())
        h = mi = s = 0
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(max(y, 1), mo)[1] and y >= 1):
        return None
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime(y, mo, d, h, mi, s)


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=60)
dates = st.lists(
    st.one_of(
        st.none(),
        st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.integers(1990, 2030),
                  st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/"])),
        st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030)),
        st.builds(lambda h, mi, s, t: f"2025-02-28{t}{h:02d}:{mi:02d}:{s:02d}", st.integers(0, 25),
                  st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  "])),
        st.text(alphabet="0123456789-/ T:", max_size=20),
    ),
    min_size=1, max_size=60,
)


def run(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.eEdDfFxpIinfty \t\r\x0b", max_size=8),
                                 st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=80))
def test_numbers(spark, values):
    assert run(spark, coerce_quantity, values) == [py_quantity(v) for v in values]
    prices = run(spark, coerce_unit_price, values)
    assert prices == [py_number(v) if py_number(v) is not None else 0.0 for v in values]


@SETTINGS
@given(values=texts)
def test_labels_and_regions(spark, values):
    assert run(spark, label, values) == [py_label(v) for v in values]
    assert run(spark, standardize_region, values) == [py_region(v) for v in values]


@SETTINGS
@given(values=dates)
def test_dates(spark, values):
    assert run(spark, parse_sale_date, values) == [py_date(v) for v in values]
