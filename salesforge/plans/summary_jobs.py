"""Summary and report jobs over the cleaned rows of ``sales_raw`` (drop policy)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import name_correction, quality, sales_analysis, summaries, trend_breaks
from salesforge.operators.cleaning import clean_sales
from salesforge.plans.inputs import read_sales_raw


def cleaned_sales(spark: SparkSession, tables_dir: str, policy: str = "drop") -> DataFrame:
    return clean_sales(read_sales_raw(spark, tables_dir), policy)


def monthly_sales_summary_job(spark, tables_dir):
    return summaries.monthly_sales_summary(cleaned_sales(spark, tables_dir))


def top_products_job(spark, tables_dir):
    return summaries.top_products(cleaned_sales(spark, tables_dir))


def region_wise_performance_job(spark, tables_dir):
    return summaries.region_wise_performance(cleaned_sales(spark, tables_dir))


def category_discount_map_job(spark, tables_dir):
    return summaries.category_discount_map(cleaned_sales(spark, tables_dir))


def anomaly_records_job(spark, tables_dir):
    return summaries.anomaly_records(cleaned_sales(spark, tables_dir))


def category_sales_trend_job(spark, tables_dir):
    return summaries.category_sales_trend(cleaned_sales(spark, tables_dir))


def customer_order_summary_job(spark, tables_dir):
    return summaries.customer_order_summary(cleaned_sales(spark, tables_dir))


def discount_effectiveness_job(spark, tables_dir):
    return summaries.discount_effectiveness(cleaned_sales(spark, tables_dir))


def top_customers_job(spark, tables_dir):
    return summaries.top_customers(cleaned_sales(spark, tables_dir))


def order_totals_job(spark, tables_dir):
    return summaries.order_totals(cleaned_sales(spark, tables_dir))


def preview_rows_job(spark, tables_dir):
    return summaries.preview_rows(cleaned_sales(spark, tables_dir))


def log_safe_revenue_job(spark, tables_dir):
    return summaries.log_safe_revenue(
        summaries.monthly_sales_summary(cleaned_sales(spark, tables_dir))
    )


def sales_cube_job(spark, tables_dir):
    return summaries.sales_cube(cleaned_sales(spark, tables_dir))


def summary_reconciliation_job(spark, tables_dir):
    return summaries.summary_reconciliation(cleaned_sales(spark, tables_dir))


def approx_customer_orders_job(spark, tables_dir):
    return summaries.approx_customer_orders(cleaned_sales(spark, tables_dir))


def discount_policy_totals_job(spark, tables_dir):
    return quality.discount_policy_totals(read_sales_raw(spark, tables_dir))


def cleaning_quality_report_job(spark, tables_dir):
    return quality.cleaning_quality_report(read_sales_raw(spark, tables_dir))


def daily_sales_summary_job(spark, tables_dir):
    return summaries.daily_sales_summary(cleaned_sales(spark, tables_dir))


def product_label_variants_job(spark, tables_dir):
    return quality.product_label_variants(read_sales_raw(spark, tables_dir))


def order_consistency_report_job(spark, tables_dir):
    return quality.order_consistency_report(read_sales_raw(spark, tables_dir))


def date_format_coverage_job(spark, tables_dir):
    return quality.date_format_coverage(read_sales_raw(spark, tables_dir))


def region_spelling_report_job(spark, tables_dir):
    return quality.region_spelling_report(read_sales_raw(spark, tables_dir))


def customer_email_variants_job(spark, tables_dir):
    return quality.customer_email_variants(read_sales_raw(spark, tables_dir))


def customer_cohorts_job(spark, tables_dir):
    return sales_analysis.customer_cohorts(cleaned_sales(spark, tables_dir))


def products_bought_together_job(spark, tables_dir):
    return sales_analysis.products_bought_together(cleaned_sales(spark, tables_dir))


def discount_response_job(spark, tables_dir):
    return sales_analysis.discount_response(cleaned_sales(spark, tables_dir))


def anomalous_orders_job(spark, tables_dir):
    return sales_analysis.anomalous_orders(cleaned_sales(spark, tables_dir))


def category_trend_breaks_job(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 1, 1), last_day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Stretches of days on which each category sold at one level."""
    return trend_breaks.category_trend_breaks(cleaned_sales(spark, tables_dir), first_day, last_day)


def correct_product_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product name with the name that it stands for."""
    return name_correction.correct_product_names(cleaned_sales(spark, tables_dir))
