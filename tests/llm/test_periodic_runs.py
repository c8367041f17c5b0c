"""Periodic stretches against a plain search over all starts and periods. All texts here are made up for the tests."""

import random

from pyspark.sql import functions as F

from salesforge.llm.periodic_runs import periodic_runs


def plain_runs(words, least):
    found = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            begins = start == 0 or words[start - 1] != words[start - 1 + period]
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, period))
            if begins and end - start >= max(least, 2 * period) and not smaller:
                found.append((start, end - start, period))
    return found


def made_text(rng):
    letters, words = "abcde"[: rng.choice([1, 2, 2, 3, 5])], ["a"]
    while len(words) < rng.randint(0, 110):
        if rng.random() < 0.4:
            words += rng.choices(letters, k=rng.randint(1, 9))
        else:
            at = rng.randrange(len(words))
            words += words[at : at + rng.randint(1, 40)] * rng.randint(1, 4)
    return words[:150]


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [made_text(rng) for _ in range(600)]
    rows = spark.createDataFrame([(i, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)], "id long, text string")
    for least in (12, 3):
        for row in rows.select("id", periodic_runs(F.col("text"), least).alias("found")).collect():
            words = texts[row.id]
            runs = [tuple(r) for r in row.found.runs]
            assert runs == plain_runs(words, least)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "Word word " * 10, "many words " * 100_000, "é " * 12 + "\u00a0"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", periodic_runs(F.col("text")).alias("found")).collect()
    found = {r.id: ([tuple(x) for x in r.found.runs], r.found.collapsed) for r in rows}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([(0, 20, 2)], "Word word"), 5: ([(0, 200_000, 2)], "many words"), 6: ([(0, 12, 1)], "é \u00a0")}
