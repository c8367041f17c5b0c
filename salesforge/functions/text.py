"""Text rules: missing tokens, trimming, labels, regions and emails."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesforge.schema import (
    EMAIL_SENTINEL,
    LEGACY_MISSING_LABEL,
    NA_TOKENS,
    UNKNOWN,
)

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000..U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Everything a label keeps, and (as a pattern) everything it deletes.
LABEL_CHARS = "abcdefghijklmnopqrstuvwxyz0123456789" + UNICODE_WHITE_SPACE
_NOT_LABEL_CHAR = (
    r"[^a-z0-9\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


NA_TOKENS_SQL = ", ".join(_sql_string(t) for t in NA_TOKENS)


def null_tokens(c: Column) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text as is."""
    return F.when(~c.isin(*NA_TOKENS) | c.isNull(), c)


def null_tokens_of(name: str) -> Column:
    """``null_tokens`` of a named column, written as one SQL expression: an IN
    list of many literals costs one call instead of one per token to build."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {quoted} IN ({NA_TOKENS_SQL}) THEN NULL ELSE {quoted} END")


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space (tabs, line breaks, no-break spaces) at both
    ends.  Spark's trim() removes only spaces; btrim() takes the whole set."""
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def label_text(c: Column, legacy_nulls: bool = False) -> Column:
    """First step of the label rule: lower-case, strip, delete everything but
    a-z, digits and white space.  NULL stays NULL (``nan`` under the legacy rule)."""
    source = F.coalesce(c, F.lit(LEGACY_MISSING_LABEL)) if legacy_nulls else c
    text = strip_unicode(F.lower(source))
    # Most labels hold only kept characters: translate() removing those leaves
    # nothing, and the far costlier regular expression runs only on the rest.
    already_clean = F.translate(text, LABEL_CHARS, "") == ""
    return F.when(already_clean, text).otherwise(F.regexp_replace(text, _NOT_LABEL_CHAR, ""))


def label_from_text(t: Column) -> Column:
    """Second step: an empty or missing result is ``unknown``."""
    return F.when(t.isNull() | (t == ""), F.lit(UNKNOWN)).otherwise(t)


def label(c: Column, legacy_nulls: bool = False) -> Column:
    """Normalised label: lower-case, stripped, then everything but a-z, digits and
    white space deleted.  Empty or missing is ``unknown`` (``nan`` for a missing
    value under the legacy rule).  Inner spaces are kept as they are.

    Spark does not share a subexpression between the branches of a CASE, so
    jobs that clean many rows project ``label_text`` first and apply
    ``label_from_text`` in a following projection."""
    return label_from_text(label_text(c, legacy_nulls))


def region_text(c: Column, legacy_nulls: bool = False) -> Column:
    """First step of the region rule: lower-cased, stripped text (a missing
    region reads ``nan`` under the legacy rule)."""
    source = F.coalesce(c, F.lit(LEGACY_MISSING_LABEL)) if legacy_nulls else c
    return strip_unicode(F.lower(source))


def region_from_text(s: Column) -> Column:
    """Second step: the first letter decides; text with a line feed, empty or
    missing is ``unknown``."""
    first = F.substring(s, 1, 1)
    usable = s.isNotNull() & ~s.contains("\n")
    return (
        F.when(usable & (first == "n"), F.lit("north"))
        .when(usable & (first == "s"), F.lit("south"))
        .when(usable & (first == "e"), F.lit("east"))
        .when(usable & (first == "w"), F.lit("west"))
        .otherwise(F.lit(UNKNOWN))
    )


def standardize_region(c: Column, legacy_nulls: bool = False) -> Column:
    """north, south, east or west by the first letter of the lower-cased, stripped
    text; anything else, text with a line feed, empty or missing is ``unknown``.
    Under the legacy rule a missing region reads as the text ``nan``: north."""
    return region_from_text(region_text(c, legacy_nulls))


def fill_email(c: Column) -> Column:
    """The email byte for byte, or the sentinel when it is missing."""
    return F.coalesce(c, F.lit(EMAIL_SENTINEL))
