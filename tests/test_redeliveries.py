"""Redelivered messages against a plain count. The messages are made up for the tests."""

import datetime as dt
import json
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesforge.schema import RAW_COLUMNS, TOPIC_RECORD_SCHEMA
from salesforge.streaming.redeliveries import HOUR, counted_sales, link, start_counted_sales
from salesforge.streaming.sources import folder_topic_records

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def message(number):
    fields = (f"ORD{number}", "lamp", "home", "1", "2.5", "0", "north", "2024-12-31", "a@b.test")
    return json.dumps(dict(zip(RAW_COLUMNS, fields))).encode()


def made_records(seed):
    """Records of three partitions: values again after seconds, exactly an hour, a little more, and in chains."""
    rng = random.Random(seed)
    records = [(message(0), minutes) for minutes in (0, 60, 120)] + [(message(1), 0), (message(1), 60.001), (b"broken", 1), (None, 2)]
    for number in range(2, 30):
        records += [(message(number), rng.choice([0, 30, 59, 60, 61, 90, 119, 150, 300, 301])) for _ in range(rng.randint(1, 6))]
    rng.shuffle(records)
    offsets = Counter()
    for value, minutes in records:
        partition = rng.randrange(3)
        yield (None, value, "shop", partition, offsets[partition], START + dt.timedelta(minutes=minutes), 0)
        offsets[partition] += 1


def plain_count(records):
    times = defaultdict(list)
    for _, value, _, _, _, time, _ in records:
        if value and value != b"broken":
            times[json.loads(value)["order_id"]].append(time)
    return {key: 1 + sum(b - a > dt.timedelta(hours=1) for a, b in zip(sorted(own), sorted(own)[1:])) for key, own in times.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart(spark, tmp_path, seed):
    records = list(made_records(seed))
    topic, output = f"{tmp_path}/topic", f"{tmp_path}/sales"
    order = random.Random(seed).sample(range(3), 3)
    # One partition after the other, cut in two, with a stop and a restart in between.
    for step in (order[:1], order[1:]):
        for partition in step:
            own = [r for r in records if r[3] == partition]
            for part in (own[len(own) // 2 :], own[: len(own) // 2]):
                spark.createDataFrame(part, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        start_counted_sales(folder_topic_records(spark, topic, 1), output, f"{tmp_path}/checkpoint", available_now=True, buckets=3).awaitTermination()
    assert Counter(row.order_id for row in counted_sales(spark, output).collect()) == plain_count(records)


def test_many_small_groups_take_little_time():
    """A micro-batch links thousands of groups, so each may take a millisecond or so, not tens of them."""
    at = np.array([0, 3, 5, 5]) * HOUR // 2
    chains = np.array([[7, 7, 0, 0, 0, 0], [7, 7, 3 * HOUR // 2, 3 * HOUR // 2, 0, 1]])
    messages = np.stack([[7, 7, 7, 8], [7, 7, 7, 8], at - HOUR // 2 + HOUR, at - HOUR // 2 + HOUR, [1] * 4, range(4)], axis=1)
    began = time.process_time()
    for _ in range(1000):
        after, sold, withdrawn, carriers = link(chains, messages)
    assert time.process_time() - began < 5
    # The first message links the two sales; the third one is within an hour of the second; the other value is a sale.
    assert after.tolist() == [[7, 7, 0, 3 * HOUR, 0, 0], [8, 8, 3 * HOUR, 3 * HOUR, 1, 3]]
    assert sold.tolist() == [3] and withdrawn[:, 4:].tolist() == [[0, 1]] and carriers.tolist() == [0]
