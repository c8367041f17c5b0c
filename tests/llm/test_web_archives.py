"""ARC archives turned into WARC archives. All archives and pages here are made up for the tests."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesforge.llm import web_archives

VERSIONS = {
    1: ("1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n", ""),
    2: ("2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n", "200 - - 0 x.arc "),
}
LONG = b"the same page " * 100
#: Payloads with line ends, header-like lines, bytes that are no text, nothing at all, and copies.
PAYLOADS = [b"", b"short", b"short", LONG, LONG, LONG, b"a\nb\r\n\r\nc\n", b"\xff\x00\n\xfe", b"http://x 1.1.1.1 20200101000000 text/html 4\nabcd\n", b"\n" * 5000, b"x" * 300_000]


def archive(version, payloads, times):
    described, more = VERSIONS[version]
    records = [f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain {more}{len(described)}\n{described}\n".encode()]
    for number, (payload, time) in enumerate(zip(payloads, times)):
        block = f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload
        records.append(f"http://example.test/a page/{number} 192.0.2.1 {time} text/html {more}{len(block)}\n".encode() + block + b"\n")
    return b"".join(records)


@pytest.mark.parametrize("version", [1, 2])
def test_records_survive_the_way_through_both_formats(spark, tmp_path, version):
    times = [20200101000000 + i for i in range(len(PAYLOADS))]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc.gz").write_bytes(gzip.compress(archive(version, PAYLOADS, times)))
    (tmp_path / "in" / "two.arc").write_bytes(b"")
    read = web_archives.read_arc(spark, f"{tmp_path}/in").where("head is not null").orderBy("at").collect()
    assert [bytes(r.payload) for r in read] == PAYLOADS
    assert read[3].url == "http://example.test/a page/3"
    rows = web_archives.convert(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    number = lambda r: int(bytes(r.head).split(b"X-Number: ")[1].split(b"\r")[0])
    info = [r for r in rows if r.headers["warc-type"] == "warcinfo"]
    pages = {number(r): r for r in rows if r.headers["warc-type"] != "warcinfo"}
    assert len(info) == 1 and len({r.headers["warc-record-id"] for r in rows}) == len(rows)
    for i, payload in enumerate(PAYLOADS):
        named = pages[i].headers
        assert hex_digits(spark, named["warc-payload-digest"]) == hashlib.sha1(payload).hexdigest()
        assert named["warc-date"] == f"2020-01-01T00:00:{i:02d}Z"
        if i in (4, 5):  # the earliest of the copies stays whole
            assert named["warc-type"] == "revisit" and named["warc-refers-to"] == pages[3].headers["warc-record-id"] and pages[i].payload == b""
        else:
            assert named["warc-type"] == "response" and bytes(pages[i].payload) == payload


def hex_digits(spark, label):
    return spark.range(1).select(web_archives.digest_hex(F.lit(label))).first()[0]


def test_files_are_plain_warc(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc").write_bytes(archive(1, [b"page", LONG], ["2020", "20201350"]))
    web_archives.convert(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "out").glob("*.gz")))
    dates = []
    while whole:  # read by the format's own rules, without the library
        head, _, rest = whole.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        named = dict(line.split(": ", 1) for line in lines[1:])
        size = int(named["Content-Length"])
        assert lines[0] == "WARC/1.0" and rest[size : size + 4] == b"\r\n\r\n"
        dates.append(named["WARC-Date"])
        whole = rest[size + 4 :]
    assert sorted(dates) == ["1970-01-01T00:00:00Z", "2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z"]


def test_damaged_archives(spark, tmp_path):
    whole = archive(1, [b"one", b"two", b"three"], [20200101000000] * 3)
    (tmp_path / "cut.arc").write_bytes(whole[:-4])
    (tmp_path / "torn.arc").write_bytes(whole.replace(b"192.0.2.1 2020", b"192.0.2.1 ?020", 1))
    rows = web_archives.read_arc(spark, str(tmp_path)).where("head is not null").collect()
    found = sorted((r.file.split("/")[-1], bytes(r.payload).strip(), r.cut) for r in rows)
    assert found == [("cut.arc", b"one", False), ("cut.arc", b"th", True), ("cut.arc", b"two", False), ("torn.arc", b"three", False), ("torn.arc", b"two", False)]


def test_pieces_of_any_size_give_the_same_records():
    rng = random.Random(1)
    whole = archive(2, PAYLOADS, [20200101000000] * len(PAYLOADS))
    expected = list(web_archives.arc_records(web_archives.Bytes(iter([whole]))))
    assert [r["payload"] for r in expected[1:]] == PAYLOADS
    for _ in range(5):
        cuts = sorted(rng.sample(range(len(whole)), 40))
        pieces = [whole[a:b] for a, b in zip([0, *cuts], [*cuts, len(whole)])]
        assert list(web_archives.arc_records(web_archives.Bytes(iter(pieces)))) == expected
