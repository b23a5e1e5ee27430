"""WARC archives: written by Spark's own file writer, read back in parallel byte ranges.

Every record is a gzip member of its own.  A reading task looks for the gzip
magic number in its range, checks each candidate by unpacking the first bytes of
it, and owns the records that begin inside the range; the last one may end in
the next task's range.  No index is needed and archives of any size split.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch
from tripkit.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
BLOCK_BYTES = 1 << 18
EMPTY_MEMBER = zlib.compressobj(wbits=31).flush()


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with `refers_to` a revisit, which keeps the HTTP header only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http + (payload if refers_to is None else b"")
    head += [f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of `pages` (page_id, url, html) below `path`.

    Of the pages with equal payloads the one with the smallest page_id is stored
    in full, the others refer to it.  A null html is an empty payload; rows
    without page_id refer to the smallest id there is, or are stored in full.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
                .select(F.col("page_id").alias("id"), F.col("digest").alias("d"), "first_id").distinct())
    marked = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("id"))
                        & (F.sha1(F.col("html").cast("binary")) == F.col("d")), "left")

    def pack(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                member = gzip_member(record_bytes(row["page_id"], row["url"], row["html"].encode(), row["first_id"]))
                if member[-1]:
                    member += EMPTY_MEMBER
                yield batch(value=pa.array([member[:-1]], pa.binary()))

    # The text writer commits files atomically on any file system and ends each row
    # with a separator.  A gzip member ends with the high byte of its length, which
    # is 0 below 16 MB (an empty member follows larger ones): that byte is the separator.
    (marked.select("page_id", "url", "html", "first_id").mapInArrow(pack, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path))


class Archive:
    """Reads a file in blocks, so that only the record at hand is in memory."""

    def __init__(self, path: str):
        uri = re.sub(r"^file:/+", "file:///", path)
        system, name = pyarrow.fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(name)
        self.size = self.file.size()

    def read(self, at: int, n: int = BLOCK_BYTES) -> bytes:
        return self.file.read_at(max(0, min(n, self.size - at)), at) if at < self.size else b""

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The WARC record packed at `at` and the place where it ends; None if there is none."""
        unpacker, out, place = zlib.decompressobj(wbits=31), [], at
        try:
            while not unpacker.eof:
                data = self.read(place)
                if not data:
                    return None
                out.append(unpacker.decompress(data))
                place += len(data)
                if len(out) == 1 and not unpacker.eof and not out[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        record = b"".join(out)
        return (record, place - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None

    def records(self, start: int, end: int) -> Iterator[bytes]:
        at = start
        while at < end:
            found = self.read(at, min(BLOCK_BYTES, end - at) + len(MAGIC) - 1).find(MAGIC)
            if found < 0:
                at += BLOCK_BYTES
                continue
            at += found
            record = self.member(at)
            if record:
                yield record[0]
            at = record[1] if record else at + 1


def parse_record(record: bytes) -> dict:
    """Header fields and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(m[1]) if (m := re.search(r"<urn:page:(\d+|-\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and f"sha1:{payload_digest(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload": payload,
            "payload_bytes": full, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records below `path`, read in ranges of `split_bytes`."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))
    n_ranges = max(1, ranges.count())

    def scan(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                for record in Archive(row["path"]).records(row["start"], row["start"] + split_bytes):
                    yield pa.RecordBatch.from_pylist([parse_record(record)], schema=RECORD)

    return (ranges.repartition(min(n_ranges, 10_000)).mapInArrow(
        scan, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed pages and list the records read back."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
