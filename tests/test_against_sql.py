"""Every job that has a reference SQL statement gives the same rows as DuckDB."""

import pytest

from salesforge.plans import cleaning_jobs as cj
from salesforge.plans import expected_sql as sql
from salesforge.plans import record_jobs as rj
from salesforge.plans import storage_jobs as st
from salesforge.plans import summary_jobs as sj
from tests.conftest import table_sets
from tests.helpers import assert_same_rows, duckdb_rows

CASES = {
    "na_token_nulls": (cj.na_token_nulls_job, sql.NA_TOKEN_NULLS_SQL, False),
    "coerce_quantity": (cj.coerce_quantity_job, sql.COERCE_QUANTITY_SQL, False),
    "coerce_unit_price": (cj.coerce_unit_price_job, sql.COERCE_UNIT_PRICE_SQL, False),
    "discount_clip": (cj.discount_clip_job, sql.DISCOUNT_CLIP_SQL, False),
    "standardize_region": (cj.standardize_region_job, sql.STANDARDIZE_REGION_SQL, False),
    "normalize_category": (cj.normalize_category_job, sql.NORMALIZE_CATEGORY_SQL, False),
    "normalize_product": (cj.normalize_product_job, sql.NORMALIZE_PRODUCT_SQL, False),
    "parse_sale_date": (cj.parse_sale_date_job, sql.PARSE_SALE_DATE_SQL, False),
    "derive_month": (cj.derive_month_job, sql.DERIVE_MONTH_SQL, False),
    "fill_email": (cj.fill_email_job, sql.FILL_EMAIL_SQL, False),
    "discount_filter_drop": (cj.discount_filter_drop_job, sql.DISCOUNT_FILTER_DROP_SQL, False),
    "discount_filter_keep_null": (cj.discount_filter_keep_null_job, sql.DISCOUNT_FILTER_KEEP_NULL_SQL, False),
    "derive_revenue": (cj.derive_revenue_job, sql.DERIVE_REVENUE_SQL, False),
    "clean_sales": (cj.clean_sales_job, sql.CLEAN_SALES_SQL, False),
    "clean_sales_stream": (cj.clean_sales_stream_job, sql.CLEAN_SALES_STREAM_SQL, False),
    "clean_sales_clip": (cj.clean_sales_clip_job, sql.CLEAN_SALES_CLIP_SQL, False),
    "clean_sales_legacy_nulls": (cj.clean_sales_legacy_nulls_job, sql.CLEAN_SALES_LEGACY_NULLS_SQL, False),
    "clean_typed_export": (cj.clean_typed_export_job, sql.CLEAN_TYPED_EXPORT_SQL, False),
    "monthly_sales_summary": (sj.monthly_sales_summary_job, sql.MONTHLY_SALES_SUMMARY_SQL, True),
    "top_products": (sj.top_products_job, sql.TOP_PRODUCTS_SQL, True),
    "region_wise_performance": (sj.region_wise_performance_job, sql.REGION_WISE_PERFORMANCE_SQL, True),
    "category_discount_map": (sj.category_discount_map_job, sql.CATEGORY_DISCOUNT_MAP_SQL, True),
    "anomaly_records": (sj.anomaly_records_job, sql.ANOMALY_RECORDS_SQL, True),
    "category_sales_trend": (sj.category_sales_trend_job, sql.CATEGORY_SALES_TREND_SQL, True),
    "customer_order_summary": (sj.customer_order_summary_job, sql.CUSTOMER_ORDER_SUMMARY_SQL, True),
    "discount_effectiveness": (sj.discount_effectiveness_job, sql.DISCOUNT_EFFECTIVENESS_SQL, True),
    "top_customers": (sj.top_customers_job, sql.TOP_CUSTOMERS_SQL, True),
    "order_totals": (sj.order_totals_job, sql.ORDER_TOTALS_SQL, True),
    "log_safe_revenue": (sj.log_safe_revenue_job, sql.LOG_SAFE_REVENUE_SQL, True),
    "sales_cube": (sj.sales_cube_job, sql.SALES_CUBE_SQL, True),
    "discount_policy_totals": (sj.discount_policy_totals_job, sql.DISCOUNT_POLICY_TOTALS_SQL, False),
    "cleaning_quality_report": (sj.cleaning_quality_report_job, sql.CLEANING_QUALITY_REPORT_SQL, False),
    "summary_reconciliation": (sj.summary_reconciliation_job, sql.SUMMARY_RECONCILIATION_SQL, True),
    "lines_to_records": (rj.lines_to_records_job, sql.LINES_TO_RECORDS_SQL, False),
    "decode_json": (rj.decode_json_job, sql.DECODE_JSON_SQL, False),
    "drop_header_rows": (rj.drop_header_rows_job, sql.DROP_HEADER_ROWS_SQL, False),
    "corrupt_message_quarantine": (rj.corrupt_message_quarantine_job, sql.CORRUPT_MESSAGE_QUARANTINE_SQL, False),
    "partitioned_write": (st.partitioned_write_job, sql.CLEAN_SALES_SQL, False),
    "month_range_summary": (st.month_range_summary_job, sql.MONTH_RANGE_SUMMARY_SQL, True),
    "materialize_tables": (st.materialize_tables_job, sql.MATERIALIZE_TABLES_SQL, True),
    "table_read": (st.table_read_job, sql.MONTHLY_SALES_SUMMARY_SQL, True),
    "daily_sales_summary": (sj.daily_sales_summary_job, sql.DAILY_SALES_SUMMARY_SQL, True),
    "late_arrival_report": (rj.late_arrival_report_job, sql.LATE_ARRIVAL_REPORT_SQL, True),
    "redelivery_report": (rj.redelivery_report_job, sql.REDELIVERY_REPORT_SQL, True),
    "file_quality_report": (rj.file_quality_report_job, sql.FILE_QUALITY_REPORT_SQL, True),
    "product_label_variants": (sj.product_label_variants_job, sql.PRODUCT_LABEL_VARIANTS_SQL, True),
    "order_consistency_report": (sj.order_consistency_report_job, sql.ORDER_CONSISTENCY_REPORT_SQL, True),
    "region_spelling_report": (sj.region_spelling_report_job, sql.REGION_SPELLING_REPORT_SQL, True),
    "customer_email_variants": (sj.customer_email_variants_job, sql.CUSTOMER_EMAIL_VARIANTS_SQL, True),
    "customer_cohorts": (sj.customer_cohorts_job, sql.CUSTOMER_COHORTS_SQL, False),
    "products_bought_together": (sj.products_bought_together_job, sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "discount_response": (sj.discount_response_job, sql.DISCOUNT_RESPONSE_SQL, False),
    "anomalous_orders": (sj.anomalous_orders_job, sql.ANOMALOUS_ORDERS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, statement, ordered = CASES[name]
    for tables_dir in table_sets(data_root):
        actual = [tuple(r) for r in job(spark, tables_dir).collect()]
        expected = duckdb_rows(statement, tables_dir)
        assert_same_rows(actual, expected, ordered=ordered)
