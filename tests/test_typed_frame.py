"""The cleaner takes a frame that lacks columns and holds numbers already."""

import datetime as dt

from salesforge.operators.cleaning import clean_sales


def test_typed_frame_without_order_ids(spark):
    lines = spark.createDataFrame(
        [
            (3, 19.99, 0.25, " WESTSIDE", "Tea kettle!", dt.date(2026, 2, 28).isoformat()),
            (None, 5.0, 0.0, None, None, "28/02/2026"),
            (7, 2.5, 1.01, "east", "Chess set", "2026-03-01"),
        ],
        "quantity int, unit_price double, discount_percent double, region string, product_name string, sale_date string",
    )
    kept = {r.quantity: r for r in clean_sales(lines).collect()}
    assert set(kept) == {3, 0}
    assert (kept[3].region, kept[3].product_name, kept[3].month) == ("west", "tea kettle", "2026-02")
    assert abs(kept[3].revenue - 3 * 19.99 * 0.75) < 1e-9
    assert (kept[0].month, kept[0].revenue) == ("unknown", 0.0)
