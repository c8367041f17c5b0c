"""Sketches, stream leaders, trend breaks and misspellings against plain versions. All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from salesforge.operators.name_correction import correct_product_names
from salesforge.operators.trend_breaks import category_trend_breaks, cuts
from salesforge.schema import CLEANED_SCHEMA
from salesforge.sources.period_counts import add_sales, counts_by_period
from salesforge.streaming import top_products as tp


def line(order_id="O1", product="mug", category="home", revenue=1.0, day=None, email="a@b.test", month="2025-01"):
    return (order_id, product, category, 1, revenue, 0.0, "north", day, email, month, revenue)


@pytest.mark.parametrize("size,share", [(14, 0.0), (9, 0.3)])
def test_counts_of_any_period(spark, tmp_path, size, share):
    rng = random.Random(2)
    months = ["2025-01", "2025-02", "2025-04", "unknown"]
    rows = [line(rng.choice([None, f"O{rng.randrange(900)}"]), email=rng.choice(["unknown@example.com", f"c{rng.randrange(700)}"]), month=rng.choice(months)) for _ in range(3000)]
    for part in (rows[:1000], rows[1000:], rows[:10]):
        add_sales(spark.createDataFrame(part, CLEANED_SCHEMA), f"{tmp_path}/store", size)
    found = {(r.from_month, r.to_month): r[2:] for r in counts_by_period(spark, f"{tmp_path}/store", size).collect()}
    values = lambda at, low, high, none: {r[at] for r in rows if low <= r[9] <= high and r[9] != "unknown" and r[at] not in (None, none)}
    assert len(found) == 6
    for (low, high), counts in found.items():
        customers, orders = values(8, low, high, "unknown@example.com"), values(0, low, high, None)
        both = values(8, low, low, "unknown@example.com") & values(8, high, high, "unknown@example.com")
        for count, exact in zip(counts, (customers, orders, both)):
            assert abs(count - len(exact)) <= share * len(customers | orders)


def test_leaders_stay_within_their_limits(spark):
    rng = random.Random(5)
    state, sums = spark.createDataFrame([], tp._SCHEMA), {}
    for _ in range(4):
        rows = [line(product=f"p{min(int(rng.paretovariate(0.7)), 500)}", revenue=rng.choice([-5.0, 0.0, 1.0, 2.0, 10.0])) for _ in range(400)]
        for row in rows:
            sums[row[1]] = sums.get(row[1], 0) + max(row[10], 0)
        state = spark.createDataFrame(tp.add_batch(spark.createDataFrame(rows, CLEANED_SCHEMA), state, 20).collect(), tp._SCHEMA)
    held = {r.product_name: r.revenue for r in state.collect() if r.product_name}
    facts = state.where("product_name is null").first()
    assert len(held) <= 20 and facts.total == sum(sums.values()) and 0 < facts.taken <= facts.total / 20
    for name, revenue in sums.items():
        assert held.get(name, 0) <= revenue <= held.get(name, 0) + facts.taken


def test_leaders_of_a_stream_after_a_restart(spark, tmp_path):
    rng = random.Random(6)
    sums = {}
    for step in range(3):
        rows = [line(product=f"p{min(int(rng.paretovariate(0.7)), 300)}", revenue=float(rng.randrange(9))) for _ in range(300)]
        for row in rows:
            sums[row[1]] = sums.get(row[1], 0) + row[10]
        spark.createDataFrame(rows, CLEANED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sales")
        if step:
            stream = spark.readStream.schema(CLEANED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/sales")
            tp.start_top_products(stream, f"{tmp_path}/store", available_now=True).awaitTermination()
    found = {r.product_name: (r.revenue_low, r.revenue_high) for r in tp.top_products(spark, f"{tmp_path}/store").collect()}
    assert found == {name: (revenue, revenue) for name, revenue in sums.items() if revenue >= 0.01 * sum(sums.values())}


def plain_cost(levels, starts):
    price = math.log(len(levels)) * np.mean(np.diff(levels) ** 2)
    return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip(starts, [*starts[1:], len(levels)])) + price * (len(starts) - 1)


def test_cuts_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(40):
        levels = rng.normal(size=13) * 0.3 + np.repeat(rng.normal(size=4) * 2, [3, 4, 3, 3])
        ways = [[0, *more] for n in range(4) for more in itertools.combinations(range(3, 11), n) if all(b - a >= 3 for a, b in zip([0, *more], [*more, 13]))]
        assert math.isclose(plain_cost(levels, cuts(levels, 3)), min(plain_cost(levels, way) for way in ways), rel_tol=1e-9)
    assert cuts(np.zeros(100)) == [0] and cuts(np.full(100, 3.3)) == [0] and cuts(np.zeros(5)) == [0]


def test_a_lasting_change_is_found(spark):
    first = dt.date(2025, 1, 1)
    at = lambda day: dt.datetime.combine(first + dt.timedelta(days=day), dt.time(9))
    rows = [line(category="a", revenue=100.0 if day < 50 else 900.0, day=at(day)) for day in range(120)]
    rows += [line(category="b", revenue=5.0, day=at(30)), line(category="c", day=None), line(category="c", day=at(500))]
    found = category_trend_breaks(spark.createDataFrame(rows, CLEANED_SCHEMA), first, first + dt.timedelta(days=119)).orderBy("category", "first_day").collect()
    assert [(r.category, (r.first_day - first).days, (r.last_day - first).days) for r in found] == [("a", 0, 49), ("a", 50, 119), ("b", 0, 119)]
    assert [round(r.typical_revenue) for r in found[:2]] == [100, 900]


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspellings_equal_all_pairs(spark):
    rng = random.Random(7)
    counts = {"silk scarf": 300, "silkscarf": 20, "silkscrf": 2, "tablet 12": 200, "tablet 11": 3, "unknown": 400, "unknowm": 2, "mug": 100, "mg": 1, "é" * 70: 100, "é" * 69: 1}
    for name in ["wireless mouse", "desk lamp", "tea", "chair", "lamp shade"]:
        counts[name] = rng.choice([40, 500])
        for _ in range(25):
            own = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(own))
                own[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", "7"])
            counts.setdefault("".join(own) or "x", rng.choice([1, 1, 3, 4, 30]))
    digits = lambda text: [c for c in text if c.isdigit()]
    better = {}
    for a, b in itertools.permutations([name for name in counts if name != "unknown"], 2):
        if counts[b] >= 10 * counts[a] and digits(a) == digits(b) and (apart := changes(a, b)) <= min(2, min(len(a), len(b)) / 4):
            better[a] = min(better.get(a, (9,)), (apart, -counts[b], b))
    main = lambda name: main(better[name][2]) if name in better else name
    rows = [line(product=name) for name, count in counts.items() for _ in range(count)]
    found = correct_product_names(spark.createDataFrame(rows, CLEANED_SCHEMA)).collect()
    assert {r.product_name: (r.main_name, r.line_count, r.total_revenue) for r in found} == {name: (main(name), count, float(count)) for name, count in counts.items()}
    assert main("silkscrf") == "silk scarf"
