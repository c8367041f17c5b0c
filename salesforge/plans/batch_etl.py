"""The whole batch job: CSV drop files to partitioned Parquet and summary tables.

    python -m salesforge.plans.batch_etl INPUT_DIR OUTPUT_DIR [DATABASE]
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators.cleaning import clean_sales
from salesforge.operators.summaries import preview_rows
from salesforge.session import build_session
from salesforge.sources import parquet_store, tables
from salesforge.sources.csv_files import csv_scan

log = logging.getLogger(__name__)


@dataclass
class BatchEtlResult:
    run_dir: str
    dataset: DataFrame
    tables: DataFrame
    preview: DataFrame
    monthly: DataFrame

    def report(self) -> None:
        """Log the stored tables, five cleaned rows and the monthly summary."""
        for title, frame in (
            ("stored tables", self.tables),
            ("cleaned rows", self.preview),
            ("monthly summary", self.monthly),
        ):
            log.info("%s:\n%s", title, "\n".join(str(r) for r in frame.collect()))


def run_batch_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    database: str = "sales_reports",
    policy: str = "drop",
) -> BatchEtlResult:
    """Read every CSV file under ``input_dir`` with a fixed text schema, clean the
    records, write them as Parquet partitioned by month then region, and
    rebuild the eight summary tables in ``database`` from that dataset.

    Each run writes a new folder ``output_dir/run-<time>-<id>`` holding
    ``cleaned`` (the dataset) and ``summaries`` (the tables' files); the tables
    in ``database`` then point at this run, so they and the returned dataset
    hold only the current files' rows.  Earlier runs' folders are left for the
    caller to keep or remove.  The cleaned output is written once and read back
    for the summaries, so the CSV files are parsed a single time.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    run_dir = f"{output_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    cleaned = clean_sales(csv_scan(spark, input_dir), policy)
    dataset_dir = f"{run_dir}/cleaned"
    parquet_store.write_partitioned(cleaned, dataset_dir)
    view = parquet_store.register_cleaned_view(spark, dataset_dir)
    tables.ensure_database(spark, database)
    listing = tables.materialize_tables(spark, view, database, work_dir=f"{run_dir}/summaries")
    return BatchEtlResult(
        run_dir=run_dir,
        dataset=parquet_store.read_cleaned(spark, dataset_dir),
        tables=listing,
        preview=preview_rows(view),
        monthly=tables.read_summary(spark, database, "monthly_sales_summary"),
    )


def main(argv: list[str]) -> int:
    logging.basicConfig(level=logging.INFO)
    if len(argv) < 2:
        print(__doc__)
        return 2
    spark = build_session()
    result = run_batch_etl(spark, argv[0], argv[1], *(argv[2:3]))
    result.report()
    return 0


def _cli() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
