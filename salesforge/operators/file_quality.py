"""Per-file dirt of CSV drop files, from a table of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.operators.records import small_or_not
from salesforge.schema import RAW_COLUMNS

_BOM = "﻿"
# A stretch between two quotes; a value with doubled quotes is several of them in a row.
_QUOTED_FIELD = r'"[^"]*"'


def field_count(line):
    """Fields of a CSV line: commas outside quoted values, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def file_quality_report(lines: DataFrame) -> DataFrame:
    """One row per file of ``lines`` (``file_name``, ``line_no``, ``line``): line
    and record counts, a byte-order mark, whether the header lists the nine
    columns in the usual order, lines ended by a carriage return, empty lines,
    lines of commas only, records with fewer or more fields than the header, and
    header lines repeated inside the file.

    Each file's header (one short row per file) is joined back to its lines,
    by a broadcast unless there are very many files.
    """
    text = F.regexp_replace(F.regexp_replace("line", "\r$", ""), f"^{_BOM}", "")
    prepared = lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        F.col("line").endswith("\r").alias("crlf"),
    )
    headers = prepared.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"),
        F.col("text").alias("_header"),
        field_count(F.col("text")).alias("_header_fields"),
    )
    bom = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_bfile"), F.col("line").startswith(_BOM).alias("has_bom")
    )
    data = prepared.join(small_or_not(headers), F.col("file_name") == F.col("_hfile"), "left")
    is_record = (F.col("line_no") > 1) & (F.col("text") != "")
    fields = field_count(F.col("text"))
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(is_record).alias("record_count"),
        F.max(F.col("_header") == F.lit(",".join(RAW_COLUMNS))).alias("header_in_usual_order"),
        F.count_if(F.col("crlf")).alias("crlf_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("text") == "")).alias("empty_lines"),
        F.count_if(is_record & (F.regexp_replace("text", ",", "") == "")).alias("comma_only_lines"),
        F.count_if(is_record & (fields < F.col("_header_fields"))).alias("short_lines"),
        F.count_if(is_record & (fields > F.col("_header_fields"))).alias("long_lines"),
        F.count_if(is_record & (F.col("text") == F.col("_header"))).alias("repeated_header_lines"),
    )
    return (
        per_file.join(bom, F.col("file_name") == F.col("_bfile"), "left")
        .select(
            "file_name",
            F.col("line_count").cast("bigint"),
            F.col("record_count").cast("bigint"),
            F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
            F.coalesce("header_in_usual_order", F.lit(False)).alias("header_in_usual_order"),
            *[F.col(c).cast("bigint") for c in ("crlf_lines", "empty_lines", "comma_only_lines",
                                               "short_lines", "long_lines", "repeated_header_lines")],
        )
        .orderBy("file_name")
    )
