"""The partitioned Parquet store and the stored summary tables."""

import glob
import os
import tempfile

import pyarrow.parquet as pq

from salesforge.operators.cleaning import clean_sales
from salesforge.plans import storage_jobs, summary_jobs
from salesforge.plans.inputs import read_sales_raw
from salesforge.plans.storage_jobs import month_range_summary
from salesforge.schema import SUMMARY_TABLES
from salesforge.session import work_area
from salesforge.sources import parquet_store, tables


def test_write_layout_and_round_trip(spark, small_tables):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "cleaned")
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    parquet_store.write_partitioned(cleaned, target)
    back = parquet_store.read_cleaned(spark, target)
    assert back.columns == cleaned.columns
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    files = glob.glob(os.path.join(target, "month=*", "region=*", "*.parquet"))
    assert files
    for f in files:
        month = f.split("month=")[1].split(os.sep)[0]
        region = f.split("region=")[1].split(os.sep)[0]
        part = pq.ParquetFile(f).read().to_pandas()
        assert "month" not in part.columns and "region" not in part.columns
        assert len(part) > 0, (month, region)


def test_existing_dataset_is_never_overwritten(spark, small_tables):
    root = tempfile.mkdtemp(prefix="store-")
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    parquet_store.write_partitioned(cleaned, os.path.join(root, "run1"))
    before = sorted(glob.glob(os.path.join(root, "run1", "**", "*.parquet"), recursive=True))
    try:
        parquet_store.write_partitioned(cleaned.where("region = 'north'"), os.path.join(root, "run1"))
        raise AssertionError("writing into an existing dataset must fail")
    except Exception as error:
        assert "already exists" in str(error).lower() or "path_already_exists" in str(error).lower()
    assert sorted(glob.glob(os.path.join(root, "run1", "**", "*.parquet"), recursive=True)) == before
    only_north = cleaned.where("region = 'north'")
    parquet_store.write_partitioned(only_north, os.path.join(root, "run2"))
    back = parquet_store.read_cleaned(spark, os.path.join(root, "run2"))
    assert back.count() == only_north.count()
    assert not glob.glob(os.path.join(root, "run2", "month=*", "region=south"))


def test_month_range_reads_only_its_partitions(spark, small_tables):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "cleaned")
    parquet_store.write_partitioned(clean_sales(read_sales_raw(spark, small_tables)), target)
    rows = parquet_store.read_month_range(spark, target, "2025-03", "2025-04")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-03" in plan
    assert {r.month for r in rows.select("month").distinct().collect()} <= {"2025-03", "2025-04"}
    summary = month_range_summary(spark, target, "2025-01", "2026-12").collect()
    assert all(r.month != "unknown" for r in summary)


def test_tables_are_replaced_not_doubled(spark, small_tables):
    area = tempfile.mkdtemp(prefix="tables-")
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    tables.ensure_database(spark, "test_reports")
    first = tables.materialize_tables(spark, cleaned, "test_reports", f"{area}/run1").collect()
    kept = sorted(glob.glob(f"{area}/run1/tables/**/*.parquet", recursive=True))
    second = tables.materialize_tables(spark, cleaned, "test_reports", f"{area}/run2").collect()
    assert first == second
    # Replacing the tables leaves the first run's files in place.
    assert kept and sorted(glob.glob(f"{area}/run1/tables/**/*.parquet", recursive=True)) == kept
    assert sorted(r.table_name for r in first) == sorted(SUMMARY_TABLES)
    monthly = tables.read_summary(spark, "test_reports").collect()
    assert [r.month for r in monthly] == sorted(r.month for r in monthly)


def test_store_file_report(spark, small_tables):
    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "cleaned")
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    parquet_store.write_partitioned(cleaned, target)
    report = parquet_store.store_file_report(spark, target).collect()
    for r in report:
        folder = os.path.join(target, f"month={r.month}", f"region={r.region}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert r.file_count == len(files)
        assert r.total_bytes == sum(os.path.getsize(os.path.join(folder, f)) for f in files)
    assert sum(r.row_count for r in report) == cleaned.count()


def test_a_published_run_replaces_the_one_before(spark, small_tables):
    rows = storage_jobs.publish_current_dataset_job(spark, small_tables).collect()
    last = {r.month: r.total_qty for r in rows if r.run_no == 2}
    assert last == {r.month: r.total_qty for r in summary_jobs.monthly_sales_summary_job(spark, small_tables).collect()}
    assert {r.run_no for r in rows} == {1, 2}


def test_small_files_are_rewritten(spark, small_tables):
    area = work_area(spark, "small_files")
    cleaned = summary_jobs.cleaned_sales(spark, small_tables)
    cleaned.repartition(6).write.partitionBy("month", "region").parquet(f"{area}/old")
    rows = parquet_store.compact_store(spark, f"{area}/old", f"{area}/new").collect()
    assert sum(r.row_count for r in rows) == cleaned.count()
    assert all(r.files_after == 1 for r in rows) and max(r.files_before for r in rows) > 1


def test_sales_move_once_when_files_are_rewritten(spark, small_tables, capsys):
    area = work_area(spark, "one_shuffle")
    summary_jobs.cleaned_sales(spark, small_tables).write.partitionBy("month", "region").parquet(f"{area}/old")
    rows, report = parquet_store.read_cleaned(spark, f"{area}/old"), parquet_store.store_file_report(spark, f"{area}/old")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        parquet_store.dealt_to_files(rows, report, 128 << 20).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_export_summaries_agree(spark, small_tables):
    rows = storage_jobs.typed_export_summaries_job(spark, small_tables).collect()
    revenue = {}
    for r in rows:
        revenue[r.table_name] = revenue.get(r.table_name, 0) + (r.total_revenue or 0)
    assert len(revenue) == 8
    assert abs(revenue["monthly_sales_summary"] - revenue["customer_order_summary"]) < 1e-6 * abs(revenue["monthly_sales_summary"])
