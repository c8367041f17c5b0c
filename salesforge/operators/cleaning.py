"""The sales cleaner: one projection of built-in expressions over raw order lines.

``clean_sales`` is used unchanged by the batch job, the stream jobs and the
typed export; only the discount policy differs between routes:

* ``drop`` (batch): keep rows whose discount parses into [0, 1];
* ``keep_null`` (stream): drop only parsed discounts outside [0, 1]; a missing
  or junk discount stays NULL, and so does that row's revenue;
* ``clip``: keep every row, clamping the discount into [0, 1] (missing is 0).

Rows are never de-duplicated: ``order_id`` repeats on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.functions import derive_month, fill_email, finite_or_null, parse_number
from salesforge.functions.dates import date_in_forms, sale_date_fields, sale_date_from_fields
from salesforge.functions.numbers import (
    clip_discount,
    number_value,
    price_from_number,
    quantity_from_number,
)
from salesforge.functions.text import (
    label_from_text,
    label_text,
    null_tokens_of,
    region_from_text,
    region_text,
)
from salesforge.schema import CLEANED_COLUMNS, RAW_COLUMNS

DISCOUNT_POLICIES = ("drop", "keep_null", "clip")


def as_raw_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The nine raw columns as text: a missing column is NULL, a typed one is cast
    to its text form (so frames with numeric prices or discounts clean too)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in RAW_COLUMNS
        ],
        *keep,
    )


def with_sale_date(df: DataFrame, source: str = "sale_date", target: str = "sale_date") -> DataFrame:
    """Add (or replace) ``target`` with the parsed sale date of ``source``, in two
    projections so the split and pattern checks run once per row."""
    fields = sale_date_fields(F.col(source))
    staged = df.select(
        "*",
        fields["parts"].alias("_date_parts"),
        fields["accepted"].alias("_date_ok"),
        fields["month_first"].alias("_date_mf"),
    )
    parsed = sale_date_from_fields(F.col("_date_parts"), F.col("_date_ok"), F.col("_date_mf"))
    return staged.withColumn(target, parsed).drop("_date_parts", "_date_ok", "_date_mf")


def with_label(df: DataFrame, source: str, target: str, legacy_nulls: bool = False) -> DataFrame:
    """Add (or replace) ``target`` with the label of ``source``, in two projections."""
    staged = df.withColumn("_label_text", label_text(F.col(source), legacy_nulls))
    return staged.withColumn(target, label_from_text(F.col("_label_text"))).drop("_label_text")


def with_region(df: DataFrame, source: str = "region", target: str = "region",
                legacy_nulls: bool = False) -> DataFrame:
    """Add (or replace) ``target`` with the standard region of ``source``, in two projections."""
    staged = df.withColumn("_region_text", region_text(F.col(source), legacy_nulls))
    return staged.withColumn(target, region_from_text(F.col("_region_text"))).drop("_region_text")


def na_token_nulls(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Turn missing-value tokens into NULL in the given text columns; other
    columns and the row count are unchanged."""
    wanted = set(columns)
    return df.select(
        *[null_tokens_of(c).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def discount_keep_condition(parsed: Column, policy: str) -> Column | None:
    """Row filter of a discount policy over the parsed discount (None: keep all)."""
    if policy == "drop":
        return parsed.between(0.0, 1.0)
    if policy == "keep_null":
        return parsed.isNull() | parsed.between(0.0, 1.0)
    if policy == "clip":
        return None
    raise ValueError(f"unknown discount policy {policy!r}; use one of {DISCOUNT_POLICIES}")


def discount_value(parsed: Column, policy: str) -> Column:
    """Discount column a policy stores for a kept row."""
    return clip_discount(parsed) if policy == "clip" else parsed


def revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount), left to right, unrounded."""
    return quantity.cast("double") * unit_price * (F.lit(1.0) - discount)


def filter_discount(df: DataFrame, policy: str = "drop") -> DataFrame:
    """Apply a discount policy to raw rows (after missing tokens are nulls):
    the other columns pass through and ``discount_percent`` becomes a double."""
    parsed = df.withColumn("discount_percent", parse_number(F.col("discount_percent")))
    keep = discount_keep_condition(F.col("discount_percent"), policy)
    kept = parsed if keep is None else parsed.where(keep)
    return kept.withColumn(
        "discount_percent", discount_value(F.col("discount_percent"), policy)
    )


def _clean(
    df: DataFrame,
    unit_price: Column,
    discount: Column,
    discount_keep: Column | None,
    legacy_nulls: bool,
    keep: Sequence[str] = (),
    date_forms: Sequence[str] | None = None,
) -> DataFrame:
    """Shared body of the cleaners, as staged projections.

    Spark evaluates a subexpression once per projection but not once per CASE
    branch, so the costly first steps (regular expressions, splits, number
    parsing) are projected on their own and the CASE logic that reads them
    twice runs in the next projection; the optimizer keeps such projections
    apart because their expressions are not cheap.
    """
    c = F.col
    if date_forms:
        dates, sale_date = [date_in_forms(c("sale_date"), date_forms).alias("_date")], c("_date")
    else:
        fields = sale_date_fields(c("sale_date"))
        dates = [fields["parts"].alias("_date_parts"), fields["accepted"].alias("_date_ok"), fields["month_first"].alias("_date_mf")]
        sale_date = sale_date_from_fields(c("_date_parts"), c("_date_ok"), c("_date_mf"))
    staged = df.select(
        *keep,
        c("order_id"),
        c("customer_email"),
        label_text(c("product_name"), legacy_nulls).alias("_product"),
        label_text(c("category"), legacy_nulls).alias("_category"),
        region_text(c("region"), legacy_nulls).alias("_region"),
        *dates,
        c("quantity").alias("_quantity_text"),
        number_value(c("quantity")).alias("_quantity"),
        unit_price.alias("_price"),
        discount.alias("_discount"),
    )
    numbers = staged.select(
        "*",
        quantity_from_number(finite_or_null(c("_quantity")), c("_quantity_text")).alias("quantity"),
        (discount_keep if discount_keep is not None else F.lit(True)).alias("_keep"),
    ).where(c("_keep"))
    typed = numbers.select(
        *keep,
        c("order_id"),
        label_from_text(c("_product")).alias("product_name"),
        label_from_text(c("_category")).alias("category"),
        c("quantity"),
        c("_price").alias("unit_price"),
        c("_discount").alias("discount_percent"),
        region_from_text(c("_region")).alias("region"),
        sale_date.alias("sale_date"),
        fill_email(c("customer_email")).alias("customer_email"),
    )
    return typed.select(
        *typed.columns,
        derive_month(c("sale_date"), legacy_nulls).alias("month"),
        revenue(c("quantity"), c("unit_price"), c("discount_percent")).alias("revenue"),
    ).select(*keep, *CLEANED_COLUMNS)


def clean_sales(
    raw: DataFrame,
    discount_policy: str = "drop",
    legacy_nulls: bool = False,
    keep: Sequence[str] = (),
    date_forms: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw text order lines.

    Missing tokens become NULL first; then quantity, price, discount, labels,
    region, date and email follow their rules and ``month`` and ``revenue`` are
    appended.  Only the discount decides whether a row survives.  With
    ``legacy_nulls`` a missing label reads ``nan``, a missing region ``north``
    and a missing month ``NaT``, as a stringify-first cleaner would give.
    Columns named in ``keep`` come along unchanged, in front.  ``date_forms``,
    such as ``["yyyy-M-d", "d.M.yyyy"]``, replaces the accepted date forms.
    """
    nulled = na_token_nulls(as_raw_text(raw, keep)).select(
        "*",
        number_value(F.col("unit_price")).alias("_price_value"),
        number_value(F.col("discount_percent")).alias("_discount_value"),
    )
    parsed = finite_or_null(F.col("_discount_value"))
    return _clean(
        nulled,
        unit_price=price_from_number(finite_or_null(F.col("_price_value"))),
        discount=discount_value(parsed, discount_policy),
        discount_keep=discount_keep_condition(F.col("_discount"), discount_policy),
        legacy_nulls=legacy_nulls,
        keep=keep,
        date_forms=date_forms,
    )


def clean_typed_export(export: DataFrame, discount_policy: str = "drop") -> DataFrame:
    """Clean an export whose ``unit_price`` and ``discount_percent`` are already
    doubles.  A NULL, NaN or infinite price is 0.0; NaN or infinite discounts
    count as missing, so under ``drop`` they remove the row."""
    text_columns = [c for c in RAW_COLUMNS if c not in ("unit_price", "discount_percent")]
    nulled = na_token_nulls(export.select(*RAW_COLUMNS), columns=text_columns)
    price = F.coalesce(finite_or_null(F.col("unit_price").cast("double")), F.lit(0.0))
    parsed = finite_or_null(F.col("discount_percent").cast("double"))
    return _clean(
        nulled,
        unit_price=price,
        discount=discount_value(parsed, discount_policy),
        discount_keep=discount_keep_condition(F.col("_discount"), discount_policy),
        legacy_nulls=False,
    )
