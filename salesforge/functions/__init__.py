"""Column -> Column cleaning rules built only from Spark's built-in expressions.

They run inside whole-stage code generation and are shared by the batch and
streaming routes.
"""

from salesforge.functions.dates import derive_month, parse_sale_date
from salesforge.functions.numbers import (
    clip_discount,
    coerce_quantity,
    coerce_unit_price,
    finite_or_null,
    parse_number,
)
from salesforge.functions.text import (
    fill_email,
    label,
    null_tokens,
    standardize_region,
    strip_unicode,
)

__all__ = [
    "clip_discount",
    "coerce_quantity",
    "coerce_unit_price",
    "derive_month",
    "fill_email",
    "finite_or_null",
    "label",
    "null_tokens",
    "parse_number",
    "parse_sale_date",
    "standardize_region",
    "strip_unicode",
]
