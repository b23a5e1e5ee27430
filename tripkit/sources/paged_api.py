"""Reading a live paged JSON API, many pages at a time.

The URL is a template with `{page}` (http://, https:// or file://).  Pages are
requested in waves that double in size; the tasks of a wave share its pages.  Each
page is judged on its own: `data`, `failed`, or `end` when it is not found or holds an
empty array.  The data ends before the first `end`; a failed page never ends it.
"""

from __future__ import annotations

import hashlib
import json
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES_PER_TASK = 8
FIRST_WAVE = 64
LARGEST_WAVE = 65_536
PAGE_SCHEMA = "page_number bigint, status string, num_records bigint, body string, body_md5 string"


def fetch_page(url: str, timeout: float = 30.0) -> tuple[str, int | None, str | None, str | None]:
    """(status, number of records, body, MD5 of the bytes received) of one page."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            received = response.read()
    except urllib.error.URLError as error:
        missing = getattr(error, "code", None) in (404, 410) or isinstance(error.reason, FileNotFoundError)
        return ("end" if missing else "failed"), None, None, None
    except OSError:
        return "failed", None, None, None
    digest = hashlib.md5(received).hexdigest()
    try:
        body = received.decode("utf-8")
        records = json.loads(body)
    except ValueError:
        return "failed", None, None, digest
    if not isinstance(records, list):
        return "failed", None, None, digest
    return ("data" if records else "end"), len(records), body, digest


def _fetch_range(spark: SparkSession, url_template: str, first: int, last: int) -> DataFrame:
    def fetch(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for page in part["id"].to_pylist():
                fields = (page, *fetch_page(url_template.format(page=page)))
                types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(fields, types)],
                                                 names=["page_number", "status", "num_records", "body", "body_md5"])

    tasks = -(-(last - first + 1) // PAGES_PER_TASK)
    return spark.range(first, last + 1, numPartitions=tasks).mapInArrow(fetch, PAGE_SCHEMA)


def fetch_pages(spark: SparkSession, url_template: str, folder: str) -> DataFrame:
    """Pages 1, 2, ... before the first `end`, kept in `folder`: (page_number, status, num_records, body, body_md5).

    Each page is requested once; some pages behind the end are requested too and left out.
    """
    first, size, end = 1, FIRST_WAVE, None
    while end is None:
        path = f"{folder}/first_page={first}"
        _fetch_range(spark, url_template, first, first + size - 1).write.parquet(path)
        end = spark.read.parquet(path).where("status = 'end'").agg(F.min("page_number")).first()[0]
        first, size = first + size, min(2 * size, LARGEST_WAVE)
    return spark.read.schema(PAGE_SCHEMA).parquet(folder).where(F.col("page_number") < end)
