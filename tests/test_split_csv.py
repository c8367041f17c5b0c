"""One CSV file read in parts of any size. The file is made up for the tests."""

import csv
import random
from collections import Counter

import pytest

from salesforge.schema import NA_TOKENS, RAW_COLUMNS
from salesforge.sources.split_csv import large_quoted_csv_scan

VALUES = ["", "a", " b ", "x,y", 'say ""', '"', "two\nlines", "\n", "a\r\nb", "c\r", "\n\nO9,x,c,1,2,0,north,2025-01-02,e\n", 'é",\n"', "nan", "1.50", "long" * 40]


def write_csv(path, rows):
    with open(path, "w", encoding="utf-8", newline="") as file:
        for row in [RAW_COLUMNS, *rows]:
            quoted = ['"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v for v in row]
            file.write(",".join(quoted) + "\n")


@pytest.fixture
def split_bytes(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, str(value)) for name, value in zip(names, (size, 1))]
    for name, value in old.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [61, 350, 5_000, 1 << 27])
def test_parts_may_meet_anywhere(spark, tmp_path, split_bytes, size):
    rng = random.Random(9)
    rows = [[rng.choice(VALUES) for _ in RAW_COLUMNS] for _ in range(150)] + [[""] * 9, [""] * 8 + ["\n" * 500 + '"' * 300]]
    write_csv(tmp_path / "sales.csv", rows)
    with open(tmp_path / "sales.csv", encoding="utf-8", newline="") as file:
        assert list(csv.reader(file))[1:] == rows
    split_bytes(size)
    got = Counter(tuple(row) for row in large_quoted_csv_scan(spark, f"{tmp_path}/sales.csv").collect())
    assert got == Counter(tuple(None if v in NA_TOKENS else v for v in row) for row in rows)


def test_a_file_with_only_a_header(spark, tmp_path):
    write_csv(tmp_path / "sales.csv", [])
    assert large_quoted_csv_scan(spark, f"{tmp_path}/sales.csv").collect() == []
