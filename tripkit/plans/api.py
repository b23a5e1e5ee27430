"""Jobs over the paged trip API: full reload, incremental load, questions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.operators.lookup import null_safe_key_join
from tripkit.operators.tables import (append_rows, create_table_if_absent, read_parquet_table,
                                      replace_table)
from tripkit.schemas import API_TRIP_COLUMNS
from tripkit.session import new_run_dir
from tripkit.sources.api_pages import page_records, read_pages
from tripkit.sources.paged_api import fetch_pages
from tripkit.sources.tables import read_table

log = logging.getLogger(__name__)

API_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in zip(API_TRIP_COLUMNS, [
        T.StringType(), T.TimestampType(), T.TimestampType(), T.LongType()]
        + [T.DoubleType()] * 5 + [T.StringType()] * 3 + [T.DoubleType()] * 6)])
CURSOR_SCHEMA = T.StructType([T.StructField("cursor", T.TimestampType())])


def load_api_trips(spark: SparkSession, pages: DataFrame, table_path: str) -> dict:
    """Replace the trip table with the records of the pages a client would read."""
    read, stop = read_pages(pages)
    replace_table(page_records(read).select(*API_TRIP_COLUMNS), table_path)
    loaded = read_parquet_table(spark, table_path, API_TRIP_SCHEMA).count()
    report = {"pages_read": stop - 1, "rows_loaded": loaded}
    log.info("API load: %s", report)
    return report


def load_api_from_url(spark: SparkSession, url_template: str, table_path: str, pages_path: str) -> DataFrame:
    """Replace the trip table with the records of a live API, unless a page failed.

    Returns (page_number, status, num_records, body_md5) of every page up to the end of the
    data.  One failed page leaves the table as it was.
    """
    pages = fetch_pages(spark, url_template, pages_path)
    failed = pages.where("status = 'failed'").count()
    if failed:
        log.error("API load failed: %d pages of %s", failed, url_template)
    else:
        replace_table(page_records(pages).select(*API_TRIP_COLUMNS), table_path)
    return pages.select("page_number", "status", "num_records", "body_md5")


def load_api_since_cursor(spark: SparkSession, pages: DataFrame, table_path: str,
                          initial_cursor: str = "2009-06-01 00:00:00") -> dict:
    """Append API trips whose drop-off is not older than the stored cursor.

    The cursor is the larger of `initial_cursor` and the stored value (the
    table's largest drop-off, kept beside the table).  Rows equal in every
    field to a target row at or after the cursor are not appended again, so
    boundary rows are absorbed and reruns add nothing.
    """
    cursor_path = table_path.rstrip("/") + "_cursor"
    create_table_if_absent(spark, table_path, API_TRIP_SCHEMA)
    create_table_if_absent(spark, cursor_path, CURSOR_SCHEMA)
    stored = read_parquet_table(spark, cursor_path, CURSOR_SCHEMA).agg(F.max("cursor")).first()[0]
    initial = spark.range(1).select(
        F.to_timestamp(F.lit(initial_cursor + " +0000"), "yyyy-MM-dd HH:mm:ss Z")).first()[0]
    cursor = max(c for c in (initial, stored) if c is not None)
    cursor_lit = F.lit(cursor).cast("timestamp")
    read, _ = read_pages(pages)
    fresh = page_records(read).where(F.col("trip_dropoff_date_time") >= cursor_lit)
    target = read_parquet_table(spark, table_path, API_TRIP_SCHEMA) \
        .where(F.col("trip_dropoff_date_time") >= cursor_lit)
    new_rows = null_safe_key_join(fresh, target, API_TRIP_COLUMNS, "left_anti") \
        .select(*API_TRIP_COLUMNS)
    append_rows(new_rows, table_path)
    table = read_parquet_table(spark, table_path, API_TRIP_SCHEMA)
    replace_table(table.agg(F.max("trip_dropoff_date_time").alias("cursor")), cursor_path)
    report = {"cursor_before": cursor}
    log.info("API incremental load: %s", report)
    return report


def dropoff_range(trips: DataFrame) -> DataFrame:
    return trips.agg(F.min("trip_dropoff_date_time").alias("min_dropoff"),
                     F.max("trip_dropoff_date_time").alias("max_dropoff"))


def payment_labels(trips: DataFrame) -> DataFrame:
    return trips.select("payment_type").distinct()


def credit_share(trips: DataFrame, label: str = "Credit") -> DataFrame:
    """100 x rows paid by exactly `label` / all rows; null on an empty table."""
    paid = F.count_if(F.col("payment_type") == label) * 100
    return trips.agg(F.try_divide(paid, F.count(F.lit(1))).cast("double").alias("credit_pct"))


def tip_total(trips: DataFrame) -> DataFrame:
    return trips.agg(F.sum("tip_amt").alias("total_tip"))


# ------------------------------------------------------------------ jobs

def _api_table(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    path = f"{new_run_dir(spark, job)}/api_trips"
    load_api_trips(spark, read_table(spark, tables_dir, "api_trip_pages"), path)
    return read_parquet_table(spark, path, API_TRIP_SCHEMA)


def run_load_api_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the API trip table from the pages; returns the table."""
    return _api_table(spark, tables_dir, "load_api_trips")


def run_api_dropoff_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dropoff_range(_api_table(spark, tables_dir, "api_dropoff_range"))


def run_api_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_labels(_api_table(spark, tables_dir, "api_payment_types"))


def run_api_credit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_share(_api_table(spark, tables_dir, "api_credit_share"))


def run_api_tip_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_total(_api_table(spark, tables_dir, "api_tip_total"))


def run_load_api_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental runs over the same pages; the second adds nothing."""
    path = f"{new_run_dir(spark, 'load_api_since_cursor')}/api_trips"
    pages = read_table(spark, tables_dir, "api_trip_pages")
    load_api_since_cursor(spark, pages, path)
    load_api_since_cursor(spark, pages, path)
    return read_parquet_table(spark, path, API_TRIP_SCHEMA)
