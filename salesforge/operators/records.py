"""Producer and consumer record codecs.

The producer turns raw CSV lines into JSON records the simple way a
line-splitting producer does (strip, split on every comma, pair with the
header names: quotes are not honoured).  The consumer decodes message values
back into the nine raw text fields, splits off values that are not a JSON
object, and drops header lines the producer sent as data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions import strip_unicode
from salesforge.schema import RAW_COLUMNS

_BOM = "﻿"
#: Most file headers, of some hundred bytes each, that are sent to every task.
MOST_HEADERS = 100_000
#: Strings of a JSON text, and valid numbers that follow a key. Strings are matched whole, so that no
#: number is looked for inside one.
_KEYED_NUMBER = r'("(?:[^"\\]|\\.)*+"\s*+:\s*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*+[,}])|("(?:[^"\\]|\\.)*+")'
#: A character that no JSON text may hold as it is.
_MARK = "\x01"
#: Texts up to this many bytes hold no number that is too long for the JSON parser.
_SHORT = 1000
#: The key of an object that is put after a message to see where the message ends.
_END = "end of message"


def small_or_not(headers: DataFrame) -> DataFrame:
    """Headers of files, marked for a broadcast if there are few enough."""
    return F.broadcast(headers) if headers.limit(MOST_HEADERS + 1).count() <= MOST_HEADERS else headers


def header_names(header_line: Column) -> Column:
    """Names of a header line: byte-order mark removed, stripped, split on commas."""
    return F.split(strip_unicode(F.regexp_replace(header_line, f"^{_BOM}", "")), ",", -1)


def split_line_by_header(line: Column, names: Column, columns: Sequence[str] = RAW_COLUMNS) -> list[Column]:
    """Strip ``line``, split it on every comma and pair the pieces with ``names``;
    extra pieces are dropped, missing ones and names absent from the header are NULL."""
    pieces = F.split(strip_unicode(line), ",", -1)
    return [
        F.get(pieces, F.coalesce(F.array_position(names, c).cast("int"), F.lit(0)) - 1).alias(c)
        for c in columns
    ]


def lines_to_records(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    columns: Sequence[str] = RAW_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One record per line (the header line included) from a table of file lines.

    The header of a file is its line number 1.  Headers are counted first: up to
    ``MOST_HEADERS`` are sent to every task, so that no line moves; more are
    joined by file name.
    """
    first_line = F.col(line_no_col) == 1
    headers = lines.where(first_line).select(
        F.col(file_col).alias("_hfile"), header_names(F.col(line_col)).alias("_names")
    )
    joined = lines.join(small_or_not(headers), F.col(file_col) == F.col("_hfile"), "left")
    # A byte-order mark opens the file, so it belongs to line 1 only.
    line = F.when(first_line, F.regexp_replace(F.col(line_col), f"^{_BOM}", "")).otherwise(
        F.col(line_col)
    )
    return joined.select(*keep, *split_line_by_header(line, F.col("_names"), columns))


def encode_json(records: DataFrame, columns: Sequence[str] = RAW_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object of strings per record, beside the ``keep`` columns; NULL fields are omitted."""
    return records.select(*keep, F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value"))


def _quoted_numbers(text: Column) -> Column:
    """A JSON text with its keyed numbers as strings, so that they decode as written."""
    marked = F.regexp_replace(text, _KEYED_NUMBER, f"$1{_MARK}$2{_MARK}$3")
    quoted = F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))
    # Only a number after a key needs this, not a time of day in a string.
    return F.when(text.rlike(r'"\s*+:\s*+-?\d') & ~F.contains(text, F.lit(_MARK)), quoted).otherwise(text)


def with_decoded(messages: DataFrame, columns: Sequence[str] = RAW_COLUMNS, exact_numbers: bool = True) -> DataFrame:
    """Add ``_decodable`` and the decoded fields (``_rec``) to topic records.

    A value decodes when it is present, valid UTF-8 and one JSON object.  JSON
    strings give their text, numbers and booleans their text as written, null or
    an absent key gives NULL, other keys are ignored.  Without ``exact_numbers``,
    for callers that only ask what decodes, numbers may be written in another way;
    this saves a search of each short text.
    """
    text = F.col("value").cast("string")
    numbered = _quoted_numbers(text)
    if not exact_numbers:
        numbered = F.when(F.octet_length("value") <= _SHORT, text).otherwise(numbered)
    # A valid message is the first of two elements of an array. Anything after its object, a closing bracket too, would change that.
    fields = ", ".join(f"`{c}`:string" for c in (*columns, _END))
    whole = F.concat(F.lit("["), numbered, F.lit(f',{{"{_END}":""}}]'))
    parsed = F.from_json(whole, f"array<struct<{fields}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # A generated row is worked out once, however often its fields are used, and no filter moves below it.
    found = F.explode_outer(F.array(F.struct(F.is_valid_utf8(text).alias("utf8"), parsed.alias("objects")))).alias("_found")
    staged = messages.select("*", found)
    record = F.get("_found.objects", F.lit(0))
    complete = (F.size("_found.objects") == 2) & F.get("_found.objects", F.lit(1))[_END].isNotNull()
    decodable = F.coalesce(F.col("_found.utf8") & complete & record.isNotNull(), F.lit(False))
    return staged.select(*messages.columns, record.alias("_rec"), decodable.alias("_decodable"))


def decoded_rows(decoded: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                 columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """The decodable records as ``keep`` columns plus the nine text fields."""
    return decoded.where(F.col("_decodable")).select(
        *keep, *[F.col("_rec").getField(c).alias(c) for c in columns]
    )


def quarantined_rows(decoded: DataFrame,
                     keep: Sequence[str] = ("partition", "offset", "timestamp", "value")) -> DataFrame:
    """The records that do not decode, as stored."""
    return decoded.where(~F.col("_decodable")).select(*keep)


def decode_json(messages: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """``partition``, ``offset`` and the nine raw fields of every decodable record."""
    return decoded_rows(with_decoded(messages, columns), columns=columns)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """``partition``, ``offset``, ``timestamp`` and ``value`` of every record that
    does not decode (NULL value, invalid UTF-8, bad JSON, non-object JSON)."""
    return quarantined_rows(with_decoded(messages, exact_numbers=False))


def drop_header_rows(records: DataFrame) -> DataFrame:
    """Drop records whose ``order_id`` is exactly ``order_id`` (a header line sent
    as data); a NULL ``order_id`` is kept."""
    return records.where(~F.col("order_id").eqNullSafe("order_id"))


def unshifted_records(records: DataFrame) -> DataFrame:
    """The records whose fields moved by one because a quoted product name was split at
    its comma, put right; the producer lost their email. Other records are left out."""
    product, rest = F.col("product_name"), F.col("category")
    quotes = lambda c: F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))
    shifted = product.startswith('"') & rest.endswith('"') & (quotes(product) % 2 == 1) & (quotes(rest) % 2 == 1)
    name = F.concat(F.substr(product, F.lit(2)), F.lit(","), F.left(rest, F.length(rest) - 1))
    moved = dict(zip(RAW_COLUMNS[2:-1], map(F.col, RAW_COLUMNS[3:])))
    return records.where(shifted).withColumns(
        {"product_name": F.replace(name, F.lit('""'), F.lit('"')), **moved, "customer_email": F.lit(None).cast("string")}
    )
