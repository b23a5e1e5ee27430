"""Responses of a paged JSON trip API: (page_number, body) rows.

A client reads pages 1, 2, ... until the first page that is absent or holds an
empty array.  Here the responses are a table, so the stop page is found with a
distributed aggregate instead of a serial loop, and every page is decoded on
the executors: `from_json` into an array of structs, then `inline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import parse_utc_text
from tripkit.schemas import API_SOURCE_FIELDS

_JSON_TYPES = {"string": T.StringType(), "timestamp": T.StringType(),
               "bigint": T.LongType(), "double": T.DoubleType()}

# Source objects as sent: field names are matched exactly, case included.
API_OBJECT_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(src, _JSON_TYPES[typ]) for src, _, typ in API_SOURCE_FIELDS]))


def first_stop_page(pages: DataFrame) -> int:
    """Number of the first page that is absent or empty (the client's stop page).

    Candidates are page 1 and every successor of a non-empty page; the stop is
    the smallest candidate that is not itself a non-empty page.  One number
    reaches the driver.
    """
    # A body that is no array is not the end of the data; `read_pages` refuses it.
    size = F.when(F.col("body").isNotNull(), F.coalesce(F.json_array_length("body"), F.lit(1)))
    full = pages.where((F.col("page_number") >= 1) & (size > 0)) \
        .select(F.col("page_number").alias("p"))
    candidates = full.select((F.col("p") + 1).alias("p")).unionByName(
        pages.sparkSession.range(1, 2).select(F.col("id").alias("p")))
    stop = candidates.join(full, "p", "left_anti").agg(F.min("p").alias("stop")).first()
    return int(stop["stop"])


def read_pages(pages: DataFrame) -> tuple[DataFrame, int]:
    """Pages a client would read, and the stop page number.

    Reading a page whose body is not a whole JSON array fails the job.
    """
    stop = first_stop_page(pages)
    broken = F.raise_error(F.concat(F.lit("body is no JSON array on page "), F.col("page_number").cast("string")))
    body = F.when(F.json_array_length("body").isNull(), broken).otherwise(F.col("body"))
    read = pages.where((F.col("page_number") >= 1) & (F.col("page_number") < stop))
    return read.withColumn("body", body), stop


def page_records(pages: DataFrame) -> DataFrame:
    """One row per object of the pages, repeats kept, lower snake case names.

    Missing fields are null; times are read as 'yyyy-MM-dd HH:mm:ss' in UTC;
    text is kept exactly.
    """
    objects = pages.select(F.inline(F.from_json("body", API_OBJECT_SCHEMA)))
    cols = []
    for src, target, typ in API_SOURCE_FIELDS:
        c = F.col(f"`{src}`")
        cols.append((parse_utc_text(c) if typ == "timestamp" else c).alias(target))
    return objects.select(*cols)
