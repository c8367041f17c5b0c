"""Summary tables over cleaned order lines.

Every summary is a plain group-by that Spark runs as a partial (map-side) plus a
final hash aggregation, so a hot key such as the anonymous-customer sentinel
is collapsed before the shuffle.  Month, region and category summaries can be
rolled up from one shared ``sales_cube`` (pass ``cube=``) so that building all
of them scans the cleaned rows once.  Rankings break ties by the group key and
put NULL measures last; ``ordered=False`` leaves the sort out for callers that
store or add up the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.operators.measures import (
    line_count,
    line_measures,
    line_parts,
    mean,
    measures_by,
    quantity_total,
    rollup_parts,
    total,
    value_count,
)

CUBE_KEYS = ("month", "region", "category")


def sales_cube_measures(cleaned: DataFrame) -> DataFrame:
    """Partial measures per (month, region, category); the input to rollups."""
    return line_measures(cleaned, CUBE_KEYS)


def sales_cube(cleaned: DataFrame) -> DataFrame:
    """Line count, revenue, units and discount sum/count per month, region and
    category present; every month/region/category summary rolls up from it."""
    return (
        sales_cube_measures(cleaned)
        .select(
            *CUBE_KEYS,
            line_count().alias("line_count"),
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_qty"),
            total("discount_percent").alias("discount_sum"),
            value_count("discount_percent").alias("discount_count"),
        )
        .orderBy(*CUBE_KEYS)
    )


def monthly_sales_summary(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Revenue, units and mean discount per month label, ``unknown`` included,
    ordered by month as text (so ``unknown`` is last)."""
    rows = (
        measures_by(["month"], cleaned, cube)
        .select(
            "month",
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_qty"),
            mean("discount_percent").alias("avg_discount"),
        )
    )
    return rows.orderBy("month") if ordered else rows


def top_products(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` product labels with the most revenue."""
    if cube is not None:
        raise ValueError("products are not in the cube; pass cleaned rows")
    return (
        line_measures(cleaned, ["product_name"])
        .select(
            "product_name",
            quantity_total().alias("total_units"),
            total("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_name"))
        .limit(k)
    )


def region_wise_performance(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Revenue and units per standardised region, by revenue descending."""
    rows = (
        measures_by(["region"], cleaned, cube)
        .select(
            "region",
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_qty"),
        )
    )
    return rows.orderBy(F.desc_nulls_last("total_revenue"), F.asc("region")) if ordered else rows


def category_discount_map(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Unweighted mean discount per category label, by that mean descending."""
    rows = (
        measures_by(["category"], cleaned, cube)
        .select("category", mean("discount_percent").alias("avg_discount"))
    )
    return rows.orderBy(F.desc_nulls_last("avg_discount"), F.asc("category")) if ordered else rows


def category_sales_trend(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Revenue and units per (month, category) present, by month then category.
    Empty combinations are not filled."""
    rows = (
        measures_by(["month", "category"], cleaned, cube)
        .select(
            "month",
            "category",
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_units"),
        )
    )
    return rows.orderBy("month", "category") if ordered else rows


def discount_effectiveness(
    cleaned: DataFrame | None = None, *, cube: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Mean discount beside revenue per category, by revenue descending."""
    rows = (
        measures_by(["category"], cleaned, cube)
        .select(
            "category",
            mean("discount_percent").alias("avg_discount"),
            total("revenue").alias("total_revenue"),
        )
    )
    return rows.orderBy(F.desc_nulls_last("total_revenue"), F.asc("category")) if ordered else rows


def order_totals(cleaned: DataFrame, ordered: bool = True) -> DataFrame:
    """Revenue and line count of every order id as stored (NULL ids form one
    group), by revenue descending, ties by id with NULL last."""
    rows = (
        line_measures(cleaned, ["order_id"])
        .select(
            "order_id",
            total("revenue").alias("order_revenue"),
            line_count().alias("line_items"),
        )
    )
    return rows.orderBy(F.desc_nulls_last("order_revenue"), F.asc_nulls_last("order_id")) if ordered else rows


def anomaly_records(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` orders with the highest summed line revenue (a ranking, not an
    outlier test)."""
    return order_totals(cleaned).limit(k)


def customer_order_summary(cleaned: DataFrame, ordered: bool = True) -> DataFrame:
    """Per customer email: exact distinct non-null orders, revenue and mean
    discount, by revenue descending.

    Distinct orders are counted in two grouping stages, (email, order) then
    email, each with map-side partial aggregation, so a customer holding a
    large share of all lines is spread over its orders in the first stage and
    no row is duplicated the way a mixed distinct/non-distinct aggregate would.
    """
    per_order = line_measures(
        cleaned.where(F.col("customer_email").isNotNull()), ["customer_email", "order_id"]
    )
    per_customer = per_order.groupBy("customer_email").agg(
        F.count("order_id").alias("total_orders"), *rollup_parts()
    )
    rows = per_customer.select(
        "customer_email",
        "total_orders",
        total("revenue").alias("total_revenue"),
        mean("discount_percent").alias("avg_discount"),
    )
    return rows.orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_email")) if ordered else rows


def top_customers(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most revenue, columns as the customer summary."""
    return customer_order_summary(cleaned).limit(k)


def approx_customer_orders(cleaned: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Customer summary with a HyperLogLog++ estimate of distinct orders, for
    inputs too large for exact distinct counting; revenue and mean discount
    stay exact.  One grouping stage instead of two."""
    grouped = (
        cleaned.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email")
        .agg(
            F.approx_count_distinct("order_id", relative_sd).alias("approx_orders"),
            *line_parts(),
        )
    )
    return grouped.select(
        "customer_email",
        F.col("approx_orders").cast("bigint").alias("approx_orders"),
        total("revenue").alias("total_revenue"),
        mean("discount_percent").alias("avg_discount"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc("customer_email"))


def log_safe_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly feed for log-scale charts: ``chart_revenue`` is the total when it
    is positive, 1.0 when it is zero or negative, NULL when it is NULL."""
    t = F.col("total_revenue")
    return monthly.select(
        "month",
        "total_revenue",
        F.when(t > 0, t).when(t.isNotNull(), F.lit(1.0)).alias("chart_revenue"),
    ).orderBy("month")


def preview_rows(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` cleaned rows, as a quick look at a dataset."""
    return cleaned.limit(n)


def summary_reconciliation(
    cleaned: DataFrame, tolerance: float = 1e-9, cube: DataFrame | None = None
) -> DataFrame:
    """Compare the revenue total of the monthly, regional, trend, customer and
    category summaries with the revenue of all cleaned rows.

    The month/region/category summaries roll up from one shared cube (``cube``,
    or one made here), whose shuffle Spark reuses across the branches of the
    union. The revenue of all rows is added up from the rows themselves, so a
    fault in the cube shows.
    """
    cube = sales_cube_measures(cleaned) if cube is None else cube
    summaries = [
        ("monthly_sales_summary", monthly_sales_summary(cube=cube, ordered=False)),
        ("region_wise_performance", region_wise_performance(cube=cube, ordered=False)),
        ("category_sales_trend", category_sales_trend(cube=cube, ordered=False)),
        ("customer_order_summary", customer_order_summary(cleaned, ordered=False)),
        ("discount_effectiveness", discount_effectiveness(cube=cube, ordered=False)),
    ]
    rows = None
    for name, summary in summaries:
        one = summary.agg(F.sum("total_revenue").alias("revenue")).select(
            F.lit(name).alias("summary_name"), "revenue"
        )
        rows = one if rows is None else rows.unionByName(one)
    everything = line_measures(cleaned, []).select(
        F.lit(None).cast("string").alias("summary_name"), total("revenue").alias("revenue")
    )
    # Six rows in all: a window without keys is the cheapest way to put the
    # cleaned total beside each summary total.
    whole = Window.partitionBy(F.lit(0))
    cleaned_revenue = F.max(F.when(F.col("summary_name").isNull(), F.col("revenue"))).over(whole)
    out = rows.unionByName(everything).select(
        "summary_name",
        F.col("revenue").alias("summary_revenue"),
        cleaned_revenue.alias("cleaned_revenue"),
    )
    diff = F.abs(F.col("summary_revenue") - F.col("cleaned_revenue"))
    agrees = F.coalesce(
        diff <= F.abs(F.col("cleaned_revenue")) * F.lit(tolerance),
        F.col("summary_revenue").isNull() & F.col("cleaned_revenue").isNull(),
    )
    return (
        out.where(F.col("summary_name").isNotNull())
        .select("summary_name", "summary_revenue", "cleaned_revenue", agrees.alias("agrees"))
        .orderBy("summary_name")
    )


def daily_sales_summary(cleaned: DataFrame) -> DataFrame:
    """Revenue, units and lines per sale day (``yyyy-MM-dd``), with the day of
    the week; lines without a date fall in ``unknown``, which sorts last."""
    day = F.coalesce(F.date_format("sale_date", "yyyy-MM-dd"), F.lit("unknown"))
    weekday = F.date_format("sale_date", "EEE")
    return (
        line_measures(cleaned.select("*", day.alias("sale_day"), weekday.alias("weekday")),
                      ["sale_day", "weekday"])
        .select(
            "sale_day",
            "weekday",
            total("revenue").alias("total_revenue"),
            quantity_total().alias("total_qty"),
            line_count().alias("line_count"),
        )
        .orderBy("sale_day")
    )
