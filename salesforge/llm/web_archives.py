"""Legacy ARC web archives turned into WARC archives, and WARC archives read back.

An ARC file begins with a `filedesc:` record that names the fields of the header lines of its
version. A record is a header line, as many bytes as that line declares, and a line feed. Each
becomes a WARC record with an identifier, a timestamp, a type and digests of its own: `warcinfo` for
the file's description, `response` for an HTTP response, `resource` for anything else. Of responses
with equal long payloads one is kept whole, and the others are `revisit` records that refer to it.

Files are read as lines, in order, and put together again by their declared lengths, so a task holds
one record at a time. An archive can't be read from its middle: files must be compressed with gzip,
or lie in one input split. Bytes that don't belong to a record are skipped up to the next header line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of the header lines of an ARC file that doesn't name them, by version.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Payloads shorter than this are never replaced by a reference.
LEAST_BYTES = 1000
#: Bytes of records that are handed on at a time. A longer record goes alone.
_BATCH_BYTES = 8 << 20
ARC_SCHEMA = "file string, at long, url string, ip string, captured string, content_type string, head binary, payload binary, cut boolean"
WARC_SCHEMA = "file string, at long, headers map<string,string>, head binary, payload binary, cut boolean"


class Bytes:
    """The bytes of one file, from pieces that arrive one after the other."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held, self.at, self.passed = pieces, b"", 0, 0

    @property
    def place(self) -> int:
        """How many bytes of the file have been read."""
        return self.passed + self.at

    def _more(self, parts: list[bytes]) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            parts.append(piece)
        return piece is not None

    def _take(self, parts: list[bytes], size: int) -> bytes:
        """Hold on to `parts` in place of what was left, and read so many bytes of them."""
        self.passed += self.at
        self.held, self.at = b"".join(parts), 0
        return self.read(size)

    def read(self, size: int) -> bytes:
        """The next `size` bytes, fewer at the end of the file."""
        if self.at + size <= len(self.held):
            self.at += size
            return self.held[self.at - size : self.at]
        parts = [self.held[self.at :]]
        have = len(parts[0])
        while have < size and self._more(parts):
            have += len(parts[-1])
        return self._take(parts, min(size, have))

    def line(self) -> bytes | None:
        """The next line without its line feed, or None at the end of the file."""
        end = self.held.find(b"\n", self.at)
        if end < 0:
            parts = [self.held[self.at :]]
            while self._more(parts) and b"\n" not in parts[-1]:
                pass
            self._take(parts, 0)
            if not self.held:
                return None
            end = self.held.find(b"\n")
        line = self.read((end if end >= 0 else len(self.held)) - self.at)
        self.at += end >= 0
        return line


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """The headers of an HTTP response, with the empty line after them, and its payload. No headers if it isn't one."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(source: Bytes) -> Iterator[dict]:
    """The records of an ARC file, the description of the file first."""
    fields = ARC_FIELDS[1]
    while True:
        at, line = source.place, source.line()
        if line is None:
            return
        text = line.decode("utf-8", "replace").rstrip("\r")
        # Addresses may hold spaces, so the other fields are counted from the end.
        described = text.startswith("filedesc:")
        values = text.rsplit(" ", (4 if len(text.split(" ")) == 5 else 9) if described else len(fields) - 1)
        if len(values) < 5 or not re.fullmatch(r"\d+", values[-1]) or not re.fullmatch(r"\d{4,14}", values[2]):
            continue
        size = int(values[-1])
        block = source.read(size)
        if described:
            version, _, names = block.partition(b"\n")
            named = names.partition(b"\n")[0].decode("utf-8", "replace").split()
            fields = named if named[-1:] == ["Archive-length"] else ARC_FIELDS[2 if version.startswith(b"2") else 1]
        head, payload = (None, block) if described else _http(block)
        url, ip, captured, content_type = values[:4]
        yield {"at": at, "url": url, "ip": ip, "captured": captured, "content_type": content_type, "head": head, "payload": payload, "cut": len(block) < size}


def warc_records(source: Bytes) -> Iterator[dict]:
    """The records of a WARC file with their named fields, names in lower case."""
    while True:
        at, line = source.place, source.line()
        if line is None:
            return
        if not re.fullmatch(rb"WARC/\d+\.\d+\r?", line):
            continue
        headers: list[list[str]] = []
        while line := (source.line() or b"").rstrip(b"\r"):
            name, colon, value = line.decode("utf-8", "replace").partition(":")
            if line[:1] in b" \t" and headers:
                headers[-1][1] += " " + line.decode("utf-8", "replace").strip()
            elif colon:
                headers.append([name.strip().lower(), value.strip()])
        known = dict(headers)
        size = int(known.get("content-length", "0"))
        block = source.read(size)
        head, payload = _http(block)
        yield {"at": at, "headers": list(known.items()), "head": head, "payload": payload, "cut": len(block) < size}


def _read(spark: SparkSession, path: str, parse: Callable[[Bytes], Iterator[dict]], schema: str, kind: pa.Schema) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        """Files and their bytes, in order. Spark reads the lines of a file in a row, one file after the other."""
        for batch in batches:
            files = batch.column("file").dictionary_encode()
            edges = [0, *(pc.indices_nonzero(pc.not_equal(files.indices[1:], files.indices[:-1])).to_numpy() + 1).tolist(), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                if high > low:
                    if batch["start"][low].as_py():
                        raise ValueError(f"{batch['file'][low]} is read in several parts: compress it or raise spark.sql.files.maxPartitionBytes")
                    lines = batch["line"].slice(low, high - low).cast(pa.large_binary())
                    whole = pa.LargeListArray.from_arrays(pa.array([0, len(lines)], pa.int64()), lines)
                    yield batch["file"][low].as_py(), pc.binary_join(whole, pa.scalar(b"\n", pa.large_binary()))[0].as_py() + b"\n"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = pieces(batches)
        waiting = next(source, None)
        rows, held = [], 0

        def of_file(file: str) -> Iterator[bytes]:
            nonlocal waiting
            while waiting and waiting[0] == file:
                piece, waiting = waiting[1], next(source, None)
                yield piece

        while waiting:
            file = waiting[0]
            for record in parse(Bytes(of_file(file))):
                rows.append(record | {"file": file})
                held += len(record["payload"])
                if held > _BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kind)

    return lines.mapInArrow(work, schema)


_PARTS = [("head", pa.binary()), ("payload", pa.binary()), ("cut", pa.bool_())]


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the ARC files under a path, whichever their versions.

    `head` has the headers of an HTTP response and is null for other records. `at` is the record's
    first byte in the file; `cut` marks a record that ends before its declared length, perhaps with a
    line feed too many.
    """
    fields = [("file", pa.string()), ("at", pa.int64()), *((name, pa.string()) for name in ("url", "ip", "captured", "content_type")), *_PARTS]
    return _read(spark, path, arc_records, ARC_SCHEMA, pa.schema(fields))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the WARC files under a path, with all its named fields in `headers`."""
    fields = [("file", pa.string()), ("at", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), *_PARTS]
    return _read(spark, path, warc_records, WARC_SCHEMA, pa.schema(fields))


_HEX_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest_label(sha1: Column) -> Column:
    """The label of a SHA-1 digest as archives write it: base 32, from hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substr(sha1, F.lit(at), F.lit(10)), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), _HEX_DIGITS, _LETTERS))


def digest_hex(label: Column) -> Column:
    """The hexadecimal digits, in lower case, of a digest's label."""
    digits = F.translate(F.substr(label, F.lit(6)), _LETTERS, _HEX_DIGITS)
    return F.lower(F.concat(*(F.lpad(F.conv(F.substr(digits, F.lit(at), F.lit(8)), 32, 16), 10, "0") for at in (1, 9, 17, 25))))


def _timestamp(captured: Column) -> Column:
    """The time of an ARC header line, from a year to a second, as WARC writes it. An impossible one counts as 1970."""
    whole = F.concat(captured, F.substr(F.lit("00000101000000"), F.length(captured) + 1))
    read = F.coalesce(F.try_to_timestamp(whole, F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp"))
    return F.date_format(read, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def with_types(records: DataFrame, first: Column | None = None, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """ARC records with what WARC asks for: `id`, `date`, `type`, `digest` (SHA-1 of the payload), and for revisits
    `refers_to`, `refers_url` and `refers_date`.

    Of responses with equal payloads of at least `least_bytes` bytes, the one with the greatest `first` stays whole, by
    default the earliest capture. An id follows from the record's file name and place, so a second run gives the same ids.
    """
    name = F.element_at(F.split("file", "/"), -1)
    hashed = F.sha2(F.concat_ws(" ", name, "at", "url", "captured"), 256)
    uuid = F.regexp_replace(F.substr(hashed, F.lit(1), F.lit(32)), r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-4$3-a$4-$5")
    kind = F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(F.col("head").isNotNull(), "response").otherwise("resource")
    known = records.select("*", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("id"), _timestamp(F.col("captured")).alias("date"), kind.alias("type"), F.sha1("payload").alias("digest"))
    known = known.withColumn("_rank", -F.unix_timestamp("date", "yyyy-MM-dd'T'HH:mm:ss'Z'") if first is None else first)
    # Records that are never replaced have a key of their own, so that they don't meet in one task.
    long = (F.col("type") == "response") & (F.octet_length("payload") >= least_bytes)
    known = known.withColumn("_alike", F.when(long, F.col("digest")).otherwise(F.col("id")))
    # One row for each payload that occurs again. Equal payloads are merged before they are sent anywhere.
    groups = known.select("_alike", "_rank", "id", "url", "date").groupBy("_alike")
    kept = groups.agg(F.max(F.struct("_rank", "id", "url", "date")).alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    joined = known.join(kept, "_alike", "left")
    again = F.col("_kept").isNotNull() & (F.col("id") != F.col("_kept.id"))
    return joined.select(
        *records.columns, "id", "date", F.when(again, "revisit").otherwise(F.col("type")).alias("type"), "digest",
        *(F.when(again, F.col(f"_kept.{own}")).alias(new) for own, new in (("id", "refers_to"), ("url", "refers_url"), ("date", "refers_date"))),
    )


def warc_bytes(typed: DataFrame) -> DataFrame:
    """The bytes of every WARC record, up to the two line ends after it, in the column `value`."""
    revisit = F.col("type") == "revisit"
    block = F.concat(F.coalesce("head", F.lit(b"")), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    content = F.when(F.col("head").isNotNull(), "application/http; msgtype=response").when(F.col("type") == "warcinfo", "text/plain").otherwise(F.col("content_type"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null where the value is
    lines = [
        F.lit("WARC/1.0"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.col("id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))), field("WARC-IP-Address", F.when(F.col("ip").rlike(r"[1-9a-f]"), F.col("ip"))),
        field("WARC-Payload-Digest", digest_label(F.col("digest"))), field("WARC-Block-Digest", digest_label(F.sha1("block"))),
        field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Refers-To-Target-URI", F.col("refers_url")), field("WARC-Refers-To-Date", F.col("refers_date")),
        field("WARC-Truncated", F.when(F.col("cut"), "unspecified")), field("Content-Type", content), field("Content-Length", F.octet_length("block").cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")
    return typed.withColumn("block", block).select(F.concat(head, "block").alias("value"))


def write_warc(typed: DataFrame, folder: str) -> None:
    """Write records as gzip-compressed WARC files to a new folder, one for each partition."""
    # Spark's text files hold the bytes as they are, and the line end between them is what ends a record.
    warc_bytes(typed).select(F.col("value").cast("string")).write.option("zlib.compress.level", "BEST_SPEED").text(folder, compression="gzip", lineSep="\r\n\r\n")


def convert(spark: SparkSession, arc_path: str, warc_folder: str, first: Column | None = None, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Turn the ARC files under a path into WARC files in a new folder; the records read back from there."""
    write_warc(with_types(read_arc(spark, arc_path), first, least_bytes), warc_folder)
    return read_warc(spark, warc_folder)
