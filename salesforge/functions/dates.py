"""Sale-date parsing into zone-less timestamps and month buckets."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesforge.schema import LEGACY_MISSING_MONTH, UNKNOWN

# Accepted forms, each matching the whole text: yyyy-M-d, the same followed by
# HH:mm:ss after a space or a T, yyyy/M/d, and M/d/yyyy (month first).
ACCEPTED_DATE_PATTERN = (
    r"\A(?:\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{2}:\d{2}:\d{2})?"
    r"|\d{4}/\d{1,2}/\d{1,2}"
    r"|\d{1,2}/\d{1,2}/\d{4})\z"
)
_SEPARATORS = "-/ T:"

# Date forms for callers that choose their own, in the order in which they are tried.
DATE_FORMS = (
    "yyyy-M-d", "yyyy-M-d HH:mm:ss", "yyyy-M-dTHH:mm:ss", "yyyy/M/d", "M/d/yyyy", "d-M-yyyy", "d.M.yyyy",
)
_FIELDS = {"yyyy": r"(\d{4})", "M": r"(\d{1,2})", "d": r"(\d{1,2})", "HH": r"(\d{2})", "mm": r"(\d{2})", "ss": r"([0-5]\d)"}


def sale_date_fields(c: Column) -> dict[str, Column]:
    """First step of date parsing: the numeric parts, whether the whole text is
    an accepted form, and whether the month comes first."""
    # One separator character makes the split a plain (non-regex) split; in
    # an accepted text a slash at position 2 or 3 means the month comes first.
    return {
        "parts": F.split(F.translate(c, _SEPARATORS, "/" * len(_SEPARATORS)), "/"),
        "accepted": c.rlike(ACCEPTED_DATE_PATTERN),
        "month_first": F.instr(c, "/").between(2, 3),
    }


def sale_date_from_fields(parts: Column, accepted: Column, month_first: Column) -> Column:
    """Second step: a ``timestamp_ntz`` when the parts name a real date and time."""

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    year = F.when(month_first, part(2)).otherwise(part(0))
    month = F.when(month_first, part(0)).otherwise(part(1))
    day = F.when(month_first, part(1)).otherwise(part(2))
    hour = F.coalesce(part(3), F.lit(0))
    minute = F.coalesce(part(4), F.lit(0))
    second = F.coalesce(part(5), F.lit(0))
    return F.when(
        accepted & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_sale_date(c: Column) -> Column:
    """A ``timestamp_ntz`` for text in an accepted form that names a real date and
    time; NULL for anything else.  Date-only forms give midnight."""
    fields = sale_date_fields(c)
    return sale_date_from_fields(fields["parts"], fields["accepted"], fields["month_first"])


def date_in_form(c: Column, form: str) -> Column:
    """A ``timestamp_ntz`` for text that as a whole has one form, such as ``d.M.yyyy``,
    and names a real date and time; NULL for anything else."""
    pieces = re.split("(yyyy|HH|mm|ss|M|d)", form)
    fields = pieces[1::2]
    if len(set(fields)) < len(fields) or not {"yyyy", "M", "d"} <= set(fields):
        raise ValueError(f"a date form names yyyy, M and d once each: {form}")
    pattern = r"\A" + "".join(_FIELDS.get(piece) or re.escape(piece) for piece in pieces) + r"\z"

    def part(field: str) -> Column:
        if field not in fields:
            return F.lit(0)
        return F.regexp_extract(c, pattern, fields.index(field) + 1).try_cast("int")

    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*map(part, _FIELDS)))


def date_in_forms(c: Column, forms: Sequence[str]) -> Column:
    """The date by the first of several forms that reads the text."""
    return F.coalesce(*(date_in_form(c, form) for form in forms))


def derive_month(ts: Column, legacy_nulls: bool = False) -> Column:
    """``yyyy-MM`` of a parsed sale date, ``unknown`` (legacy: ``NaT``) when missing."""
    missing = LEGACY_MISSING_MONTH if legacy_nulls else UNKNOWN
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(missing))
