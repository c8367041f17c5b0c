"""Draws towards a target against a plain version. All texts here are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from salesforge.llm import target_resampling
from salesforge.llm.gram_table import GramTable, xxhash64

LETTERS = ["ab", "Cd", "é", "x9", "the", "averyveryveryverylongwordofmanyletters" * 2]


def plain_features(text, longest):
    folded = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    texts = [rng.choice([" ", ", ", "-"]).join(rng.choice(LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, "?!"), (903, "word " * 50_000), (903, "word " * 50_000)]
    return [(key, text, 1, 2, "x") for key, text in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_the_plain_version(spark, documents, longest):
    target = ["ab ab the", None, "x9 the Ab", ""]
    docs = spark.createDataFrame(documents, "doc_id long, text string, score int, rank int, found string")
    items = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    rows = target_resampling.resample(docs, items, 30, 7, 20, longest=longest, buckets=50).collect()

    def counts(texts):
        found = [0] * 50
        for text in texts:
            for feature in plain_features(text, longest)[1]:
                found[zlib.crc32(feature) % 50] += 1
        return found

    s, t = counts(row[1] for row in documents), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 50) / ((a + 1) * (sum(t) + 50)))) for a, b in zip(s, t)]
    expected = []
    for key, text, *_ in documents:
        words, features = plain_features(text, longest)
        weight = sum(gains[zlib.crc32(f) % 50] for f in features) // max(len(features), 1)
        even = (int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(even))), len(words)))
    enough = sorted((-score, key) for key, _, _, score, words in expected if words >= 20)
    ranks = {}
    for rank, (_, key) in enumerate(enough[: 30 * len(enough) // 100], 1):
        ranks.setdefault(key, []).append(rank)
    assert sorted(tuple(r)[:4] for r in rows) == sorted(row[:4] for row in expected)
    drawn = sorted((r.rank, r.doc_id) for r in rows if r.rank)
    assert drawn == sorted((rank, key) for key, own in ranks.items() for rank in own)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).collect() == []


def test_table_of_strings():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 12, 31, 32, 70]))) for _ in range(2000)]
    data, sizes = np.frombuffer(b"".join(strings) + bytes(8), np.uint8), np.array([*map(len, strings)])
    starts = np.cumsum(sizes) - sizes
    assert xxhash64(data, starts, sizes).tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    table = GramTable(data, starts, sizes, 77)
    assert all(table.count[slot] == strings.count(s) and table.bucket[slot] == zlib.crc32(s) % 77 for slot, s in zip(table.slots, strings))


def test_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr("salesforge.llm.gram_table.xxhash64", lambda data, starts, sizes: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"abacab" + bytes(8), np.uint8)
    table = GramTable(data, np.array([0, 2, 4]), np.array([2, 2, 2]), 10)
    assert table.slots[0] == table.slots[2] != table.slots[1]
