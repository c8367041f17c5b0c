"""Properties that hold whatever the input: split independence, agreement
between summaries, and the order of the discount policies."""

from pyspark.sql import functions as F

from salesforge.operators import quality, summaries
from salesforge.operators.cleaning import clean_sales
from salesforge.plans.inputs import read_sales_raw
from tests.conftest import table_sets


def test_results_do_not_depend_on_partitioning(spark, data_root):
    for tables_dir in table_sets(data_root):
        raw = read_sales_raw(spark, tables_dir)
        one = clean_sales(raw.coalesce(1))
        many = clean_sales(raw.repartition(7))
        for build in (summaries.monthly_sales_summary, summaries.customer_order_summary, summaries.sales_cube):
            assert build(one).collect() == build(many).collect()


def test_summaries_agree_on_revenue(spark, data_root):
    for tables_dir in table_sets(data_root):
        rows = summaries.summary_reconciliation(clean_sales(read_sales_raw(spark, tables_dir))).collect()
        assert len(rows) == 5 and all(r.agrees for r in rows)


def test_rollups_equal_direct_summaries(spark, small_tables):
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    cube = summaries.sales_cube_measures(cleaned)
    for build in (summaries.monthly_sales_summary, summaries.region_wise_performance,
                  summaries.category_discount_map, summaries.category_sales_trend,
                  summaries.discount_effectiveness):
        assert build(cleaned).collect() == build(cube=cube).collect()


def test_top_k_are_prefixes_of_full_rankings(spark, small_tables):
    cleaned = clean_sales(read_sales_raw(spark, small_tables))
    assert summaries.anomaly_records(cleaned).collect() == summaries.order_totals(cleaned).limit(5).collect()
    assert summaries.top_customers(cleaned).collect() == summaries.customer_order_summary(cleaned).collect()[:20]


def test_policies(spark, data_root):
    for tables_dir in table_sets(data_root):
        raw = read_sales_raw(spark, tables_dir)
        totals = {r.policy: r for r in quality.discount_policy_totals(raw).collect()}
        assert totals["drop"].row_count <= totals["keep_null"].row_count <= totals["clip"].row_count
        assert totals["clip"].row_count == raw.count()
        assert totals["drop"].row_count == totals["keep_null"].revenue_rows
        stream = clean_sales(raw, "keep_null").where(F.col("discount_percent").isNotNull())
        assert stream.exceptAll(clean_sales(raw, "drop")).count() == 0
        assert clean_sales(raw, "drop").exceptAll(stream).count() == 0


def test_approximate_orders_within_ten_percent(spark, data_root):
    for tables_dir in table_sets(data_root):
        cleaned = clean_sales(read_sales_raw(spark, tables_dir))
        exact = {r.customer_email: r for r in summaries.customer_order_summary(cleaned).collect()}
        approx = summaries.approx_customer_orders(cleaned).collect()
        assert len(approx) == len(exact)
        for r in approx:
            e = exact[r.customer_email]
            assert abs(r.approx_orders - e.total_orders) <= -(-e.total_orders // 10)
            assert r.total_revenue == e.total_revenue and r.avg_discount == e.avg_discount


def test_quality_report_bounds(spark, small_tables):
    raw = read_sales_raw(spark, small_tables)
    n = raw.count()
    rows = quality.cleaning_quality_report(raw).collect()
    assert [r.column_name for r in rows][0] == "order_id" and len(rows) == 9
    assert all(r.missing_count + r.invalid_count <= n for r in rows)
