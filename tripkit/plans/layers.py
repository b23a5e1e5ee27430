"""The layered trip pipeline: raw -> staged -> daily report -> revenue mart.

* ingest: monthly files of both services, conformed by name to one raw schema,
  stamped with service, file and extraction time, appended.
* stage: unified pickup/drop-off, filtered, one row per trip key (newest
  extraction wins), payment code named; replaced by pickup interval.
* report: per day, service and payment name, counts, sums and means;
  replaced by day interval.
* mart: revenue and trips per pickup zone name, month and service.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import months_touched, truncate_to_second
from tripkit.operators.dedup import keep_first_per_key, newest_first
from tripkit.operators.lookup import with_payment_name, with_zone_name
from tripkit.operators.quality import Check, non_negative, not_null, positive, run_checks
from tripkit.operators.tables import IntervalTable, append_rows, read_parquet_table, replace_table
from tripkit.schemas import (DAILY_REPORT_KEY, DAILY_REPORT_SCHEMA, RAW_RENAMES, RAW_TRIP_SCHEMA,
                             SERVICES, STAGED_KEY, STAGED_TRIP_SCHEMA, TRIP_TABLES,
                             ZONE_REVENUE_SCHEMA)
from tripkit.sources.tables import month_file_name, read_table

log = logging.getLogger(__name__)

RAW_PARTITIONS = ["taxi_type", "source_file"]


# ---------------------------------------------------------------- raw layer

def conform_raw(df: DataFrame, service: str) -> DataFrame:
    """One service's landed rows in the raw schema: names normalized, times cut
    to whole seconds, columns the service lacks as typed nulls."""
    present = set(df.columns)
    source_of = {v: k for k, v in RAW_RENAMES.items()}
    cols = []
    for f in RAW_TRIP_SCHEMA.fields:
        if f.name == "taxi_type":
            c = F.lit(service)
        elif f.name == "extracted_at":
            c = F.col("fetched_at")
        else:
            src = source_of.get(f.name, f.name)
            c = F.col(src) if src in present else F.lit(None)
            if src in present and f.name.endswith("_datetime"):
                c = truncate_to_second(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def raw_rows(spark: SparkSession, tables_dir: str, start: str, end: str,
             services: Sequence[str] = SERVICES) -> tuple[DataFrame, dict[str, list[str]]]:
    """Raw rows of every download of each month file the closed range touches.

    Returns the rows and, per service, the expected file names.
    """
    months = months_touched(start, end)
    frames, expected = [], {}
    for service in services:
        names = [month_file_name(service, m) for m in months]
        expected[service] = names
        landed = read_table(spark, tables_dir, TRIP_TABLES[service])
        frames.append(conform_raw(landed.where(F.col("source_file").isin(names)), service))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, expected


def ingest_raw_trips(spark: SparkSession, tables_dir: str, raw_path: str,
                     start: str = "2024-01-01", end: str = "2024-06-30",
                     services: Sequence[str] = SERVICES) -> dict:
    """Append raw trips of every month the range touches; report missing files
    and rows per service and file."""
    rows, expected = raw_rows(spark, tables_dir, start, end, services)
    names = [n for files in expected.values() for n in files]
    appended = Observation("appended rows")
    append_rows(rows.observe(appended, *[F.count_if(F.col("source_file") == n).alias(n) for n in names]),
                raw_path, RAW_PARTITIONS)
    counts = {(service, name): appended.get[name] for service, files in expected.items()
              for name in files if appended.get[name]}
    missing = [name for name in names if not appended.get[name]]
    for name in missing:
        log.warning("month file %s is missing; skipped", name)
    log.info("raw rows per service and file: %s", counts)
    return {"missing_files": missing, "rows_per_file": counts}


def append_by_pickup_month(rows: DataFrame, raw_path: str, start: str, end: str) -> None:
    """Append raw rows so that each pickup month in [start, end) can be read by itself.

    Pickups outside that range, often odd dates, share one folder per file.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    pickup = F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime")
    month = F.when((pickup >= lo) & (pickup < hi), F.trunc(F.to_date(pickup), "month"))
    append_rows(rows.withColumn("pickup_month", month), raw_path, [*RAW_PARTITIONS, "pickup_month"])


def read_raw(spark: SparkSession, raw_path: str, pickup_month: dt.date | None = None) -> DataFrame:
    """The raw table, or one pickup month of a table filled by `append_by_pickup_month`."""
    if pickup_month is None:
        return read_parquet_table(spark, raw_path, RAW_TRIP_SCHEMA)
    schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("pickup_month", T.DateType())])
    return read_parquet_table(spark, raw_path, schema).where(F.col("pickup_month") == F.lit(pickup_month)).drop("pickup_month")


# ------------------------------------------------------------ staged layer

def stage_trips(raw: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Staged trips with pickup in [start, end).

    pickup/drop-off are the first non-null of the tpep and lpep columns.  Rows
    need pickup, drop-off, fare and payment code.  Per key (pickup, drop-off,
    pickup zone, drop-off zone, fare) of either service the newest extraction
    wins, ties going to the smallest (taxi_type, payment_type, passenger_count
    with nulls first, trip_distance, total_amount).  The kept row's payment code
    is then named; a code without a name drops the trip.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    pickup = F.coalesce("tpep_pickup_datetime", "lpep_pickup_datetime")
    dropoff = F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime")
    # The per-service predicate is implied by the unified one; it is stated
    # again because Parquet row-group skipping cannot see through coalesce.
    either = (F.col("tpep_pickup_datetime").between(lo, hi)
              | F.col("lpep_pickup_datetime").between(lo, hi))
    kept = (raw.where(either)
            .select(pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"),
                    F.col("pu_location_id").alias("pickup_location_id"),
                    F.col("do_location_id").alias("dropoff_location_id"),
                    "fare_amount", "taxi_type", "payment_type", "passenger_count",
                    "trip_distance", "total_amount", "extracted_at")
            .where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi)
                   & F.col("dropoff_datetime").isNotNull() & F.col("fare_amount").isNotNull()
                   & F.col("payment_type").isNotNull()))
    payload = ["taxi_type", "payment_type", "passenger_count", "trip_distance", "total_amount"]
    order = [newest_first("extracted_at")] + [F.col(c) for c in payload]
    newest = keep_first_per_key(kept, STAGED_KEY, order, payload)
    named = with_payment_name(newest, payments, "payment_type", "inner")
    return named.select(
        *STAGED_KEY, "taxi_type", "payment_type_name",
        F.col("passenger_count").cast("int").alias("passenger_count"),
        "trip_distance", "total_amount")


STAGING_TABLE = "staging.trips"
STAGING_CHECKS: list[Check] = (
    not_null("pickup_datetime", "dropoff_datetime", "pickup_location_id",
             "dropoff_location_id", "fare_amount", "taxi_type", "payment_type_name",
             "total_amount")
    + non_negative("passenger_count", "trip_distance")
    + [Check(STAGED_KEY, "unique")]
)


def staged_table(spark: SparkSession, name: str, path: str, grain: str = "month") -> IntervalTable:
    """Staged trips partitioned by pickup month (the unit in which files arrive)."""
    schema = T.StructType(STAGED_TRIP_SCHEMA.fields + [T.StructField("pickup_period", T.DateType())])
    return IntervalTable(spark, name, path, schema, "pickup_datetime", "pickup_period", grain)


def write_staged(spark: SparkSession, staged: DataFrame, table: IntervalTable, start: str,
                 end: str) -> None:
    """Replace only staged rows with pickup in [start, end)."""
    rows = staged.withColumn("pickup_period", table.period_of("pickup_datetime"))
    table.replace_interval(rows, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))


# ------------------------------------------------------------ report layer

def daily_trip_report(staged: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Per (trip_date, taxi_type, payment_type_name): trips, sums and means.

    Days are whole and half-open on pickup: [start_date, end_date).  Means are
    sums over the count of non-null values, null over only nulls.
    """
    lo = F.lit(start_date).cast("timestamp_ntz")
    hi = F.lit(end_date).cast("timestamp_ntz")
    measures = [("passenger_count", "total_passengers", "avg_passengers_per_trip"),
                ("trip_distance", "total_distance", "avg_distance_per_trip"),
                ("fare_amount", "total_fare_amount", "avg_fare_per_trip"),
                ("total_amount", "total_amount", "avg_total_amount_per_trip")]
    aggs = [F.count(F.lit(1)).alias("total_trips")]
    for src, total, avg in measures:
        total_col = F.sum(src)
        if src == "passenger_count":
            total_col = total_col.cast("bigint")
        aggs += [total_col.alias(total), F.avg(src).alias(avg)]
    return (staged.where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))
            .groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                     "payment_type_name")
            .agg(*aggs)
            .select(*DAILY_REPORT_SCHEMA.fieldNames())
            .orderBy(F.col("trip_date").desc(), "taxi_type", "payment_type_name"))


REPORT_TABLE = "reports.trips_report"
REPORT_CHECKS: list[Check] = (
    not_null("total_trips", "total_fare_amount", "avg_fare_per_trip", "total_amount",
             "avg_total_amount_per_trip")
    + non_negative("total_trips", "total_passengers", "avg_passengers_per_trip",
                   "total_distance", "avg_distance_per_trip")
    + [Check(DAILY_REPORT_KEY, "unique")]
)


def report_table(spark: SparkSession, name: str, path: str, grain: str = "month") -> IntervalTable:
    """Daily report rows partitioned by month of trip_date."""
    schema = T.StructType(DAILY_REPORT_SCHEMA.fields + [T.StructField("trip_period", T.DateType())])
    return IntervalTable(spark, name, path, schema, "trip_date", "trip_period", grain)


def write_report(spark: SparkSession, report: DataFrame, table: IntervalTable,
                 start_date: str, end_date: str) -> None:
    """Replace only report rows whose trip_date is in [start_date, end_date)."""
    report = report.withColumn("trip_period", table.period_of("trip_date"))
    lo = dt.datetime.fromisoformat(start_date)
    hi = dt.datetime.fromisoformat(end_date)
    table.replace_interval(report, lo, hi)


# -------------------------------------------------------------- revenue mart

def monthly_zone_revenue(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue and trips per pickup zone name, month and service (Yellow, Green).

    Zones sharing a name form one group; trips without a zone form the null
    group.
    """
    named = with_zone_name(staged, zones, "pickup_location_id", "pickup_zone")
    return (named.groupBy("pickup_zone",
                          F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
                          F.initcap("taxi_type").alias("service_type"))
            .agg(F.sum("total_amount").alias("revenue_monthly_total_amount"),
                 F.count(F.lit(1)).alias("total_monthly_trips"))
            .select(*ZONE_REVENUE_SCHEMA.fieldNames()))


def materialize_mart(mart: DataFrame, path: str) -> None:
    replace_table(mart, path, ["revenue_month"])


def extended_staging_checks(payment_names: Sequence[str]) -> list[Check]:
    return (positive("fare_amount", "total_amount")
            + [Check("taxi_type", "accepted_values", values=tuple(SERVICES)),
               Check("payment_type_name", "accepted_values", values=tuple(payment_names)),
               Check("dropoff_datetime", "custom", name="dropoff_not_before_pickup",
                     predicate=F.col("dropoff_datetime") < F.col("pickup_datetime"))])


def run_staging_checks(staged: DataFrame) -> DataFrame:
    return run_checks(staged, STAGING_TABLE, STAGING_CHECKS)


def run_report_checks(report: DataFrame) -> DataFrame:
    return run_checks(report, REPORT_TABLE, REPORT_CHECKS)
