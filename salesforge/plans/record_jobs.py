"""Producer and consumer codec jobs over ``csv_lines`` and ``sales_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import delivery, file_quality, records
from salesforge.operators.cleaning import clean_sales
from salesforge.plans.inputs import read_table
from salesforge.session import work_area


def lines_to_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV line as the line-splitting producer would pair it with its header."""
    return records.lines_to_records(read_table(spark, tables_dir, "csv_lines"))


def encode_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer records as JSON objects of strings."""
    return records.encode_json(records.lines_to_records(read_table(spark, tables_dir, "csv_lines")))


def decode_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable topic records as message position plus the nine raw fields."""
    return records.decode_json(read_table(spark, tables_dir, "sales_messages"))


def drop_header_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records without the header lines the producer sent as data."""
    return records.drop_header_rows(
        records.decode_json(read_table(spark, tables_dir, "sales_messages"))
    )


def corrupt_message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that do not decode to their own folder; read it back."""
    target = f"{work_area(spark, 'quarantine')}/quarantine"
    records.corrupt_messages(read_table(spark, tables_dir, "sales_messages")).write.mode(
        "errorifexists"
    ).parquet(target)
    return spark.read.parquet(target)


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late sales messages arrive, per sale month."""
    return delivery.late_arrival_report(read_table(spark, tables_dir, "sales_messages"))


def month_close_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late messages changed in months that had ended."""
    return delivery.month_close_revisions(read_table(spark, tables_dir, "sales_messages"))


def repair_shifted_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales won back from messages whose fields had moved by one."""
    decoded = records.drop_header_rows(records.decode_json(read_table(spark, tables_dir, "sales_messages")))
    return clean_sales(records.unshifted_records(decoded), "keep_null", keep=("partition", "offset"))


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once, per topic partition."""
    return delivery.redelivery_report(read_table(spark, tables_dir, "sales_messages"))


def file_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV drop file: lines, records and the kinds of dirt found."""
    return file_quality.file_quality_report(read_table(spark, tables_dir, "csv_lines"))
