"""The report's eight ordered feeds, served from the stored summary tables.

Each feed keeps the columns its chart uses, in one long table: ``feed`` names
the chart, ``position`` is the row's place in that feed's defined order,
``label``/``sub_label`` carry the keys and the measures sit in typed columns
(NULL where a feed has no such measure).  Revenue for log-scale charts is in
``chart_revenue`` (zero or negative totals shown as 1).  Every feed is a
summary table, bounded by the number of months, regions and categories or by
its top-k (the customer feed is cut to its top rows before numbering), so
numbering rows with an unpartitioned window stays cheap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_COLUMNS = (
    "feed",
    "position",
    "label",
    "sub_label",
    "total_revenue",
    "chart_revenue",
    "avg_discount",
    "line_items",
)


def _chart(revenue: Column) -> Column:
    return F.when(revenue > 0, revenue).when(revenue.isNotNull(), F.lit(1.0))


def _feed(
    name: str,
    table: DataFrame,
    order: list[Column],
    label: str,
    sub_label: str | None = None,
    revenue: str | None = None,
    avg_discount: str | None = None,
    line_items: str | None = None,
    k: int | None = None,
) -> DataFrame:
    rev = F.col(revenue) if revenue else F.lit(None).cast("double")
    if k:
        # A distributed top-k first: only the k kept rows meet the window below.
        table = table.orderBy(*order).limit(k)
    ranked = table.select(
        F.lit(name).alias("feed"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        (F.col(sub_label) if sub_label else F.lit(None)).cast("string").alias("sub_label"),
        rev.cast("double").alias("total_revenue"),
        _chart(rev).cast("double").alias("chart_revenue"),
        (F.col(avg_discount) if avg_discount else F.lit(None)).cast("double").alias("avg_discount"),
        (F.col(line_items) if line_items else F.lit(None)).cast("bigint").alias("line_items"),
    )
    return ranked


def dashboard_feeds(tables: Mapping[str, DataFrame], top_customers: int = 20) -> DataFrame:
    """Monthly trend, top products, regions, category discounts, top orders,
    category trend, top customers and discount effectiveness, in that order."""
    d, a = F.desc_nulls_last, F.asc
    feeds = [
        _feed("monthly_trend", tables["monthly_sales_summary"], [a("month")], "month",
              revenue="total_revenue"),
        _feed("top_products", tables["top_products"], [d("total_revenue"), a("product_name")],
              "product_name", revenue="total_revenue"),
        _feed("regions", tables["region_wise_performance"], [d("total_revenue"), a("region")],
              "region", revenue="total_revenue"),
        _feed("category_discounts", tables["category_discount_map"],
              [d("avg_discount"), a("category")], "category", avg_discount="avg_discount"),
        _feed("top_orders", tables["anomaly_records"],
              [d("order_revenue"), F.asc_nulls_last("order_id")], "order_id",
              revenue="order_revenue", line_items="line_items"),
        _feed("category_trend", tables["category_sales_trend"], [a("month"), a("category")],
              "month", sub_label="category", revenue="total_revenue"),
        _feed("top_customers", tables["customer_order_summary"],
              [d("total_revenue"), a("customer_email")], "customer_email",
              revenue="total_revenue", avg_discount="avg_discount", k=top_customers),
        _feed("discount_effectiveness", tables["discount_effectiveness"],
              [d("total_revenue"), a("category")], "category", revenue="total_revenue",
              avg_discount="avg_discount"),
    ]
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    order = F.create_map(*[x for i, f in enumerate(
        ["monthly_trend", "top_products", "regions", "category_discounts", "top_orders",
         "category_trend", "top_customers", "discount_effectiveness"]) for x in (F.lit(f), F.lit(i))])
    return out.orderBy(order[F.col("feed")], "position").select(*FEED_COLUMNS)
