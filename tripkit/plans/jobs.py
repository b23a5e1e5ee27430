"""Runnable jobs, each taking (spark, tables_dir) and returning its result.

Jobs that write keep their tables in a fresh folder under the session's
`spark.checkpoint.dir`; questions asked of a built table (the revenue mart,
the backfilled CSV table, the partitioned trips) build it first.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.tables import delete_insert, merge_upsert, read_parquet_table
from tripkit.plans import analytics, csv_loads, layers, loads
from tripkit.plans.layer_jobs import LayerRun, build_mart, build_raw, build_staged
from tripkit.plans.staged_view import define_staged_view
from tripkit.schemas import RAW_TRIP_SCHEMA, ZONE_REVENUE_KEY, ZONE_REVENUE_SCHEMA
from tripkit.session import new_run_dir
from tripkit.sources import csv_text
from tripkit.sources.tables import latest_downloads, read_table

log = logging.getLogger(__name__)


def _same(name: str, a: DataFrame, b: DataFrame) -> DataFrame:
    """Return `a` after checking that the one-row answers `a` and `b` agree."""
    ra, rb = a.collect(), b.collect()
    if ra != rb:
        raise RuntimeError(f"{name}: answers differ between layouts: {ra} vs {rb}")
    return a


# ------------------------------------------------------------- layouts

def vendors_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendors dropped off in a closed range, equal on plain and partitioned tables."""
    plain = latest_downloads(read_table(spark, tables_dir, "yellow_trips"))
    target = f"{new_run_dir(spark, 'vendors_in_range')}/trips_by_dropoff_day"
    partitioned = loads.partition_by_dropoff_day(spark, tables_dir, target, files=None)
    return _same("vendors_in_range", analytics.vendors_in_range(plain),
                 analytics.vendors_in_range(partitioned))


def _external_and_native(spark: SparkSession, tables_dir: str, job: str,
                         files: Sequence[str] | None = None):
    run = LayerRun(spark, job)
    return loads.materialize_trip_table(spark, tables_dir, run.path("native"),
                                        run.table_name("yellow_external"),
                                        run.table_name("yellow_native"), files)


def distinct_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup zones, equal on the external and the materialized table."""
    external, native = _external_and_native(spark, tables_dir, "distinct_pickup_zones")

    def zones(df: DataFrame) -> DataFrame:
        return df.agg(F.count_distinct("PULocationID").alias("zones"))
    return _same("distinct_pickup_zones", zones(native), zones(external))


def trip_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow rows, equal on the external and the materialized table."""
    external, native = _external_and_native(spark, tables_dir, "trip_row_count")

    def trips(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("trips"))
    return _same("trip_row_count", trips(native), trips(external))


def materialize_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External table in place plus a native copy; returns the native rows."""
    external, native = _external_and_native(spark, tables_dir, "materialize_trip_table",
                                            loads.YELLOW_2024_FILES)
    if external.count() != native.count():
        raise RuntimeError("native copy differs from the external table")
    return native


def partition_trips_by_dropoff_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'partition_trips_by_dropoff_day')}/trips_by_dropoff_day"
    return loads.partition_by_dropoff_day(spark, tables_dir, target)


def write_repartitioned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'write_repartitioned_trips')}/yellow_2024_06"
    return loads.write_repartitioned(spark, tables_dir, target)


def publish_month_files_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    dest = f"{new_run_dir(spark, 'publish_month_files_verified')}/published"
    return loads.publish_verified(spark, tables_dir, dest)


def load_yellow_month_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load January 2024 twice into a replaced table; returns the table."""
    target = f"{new_run_dir(spark, 'load_yellow_month_table')}/yellow_trips"
    loads.load_yellow_month_table(spark, tables_dir, target)
    loads.load_yellow_month_table(spark, tables_dir, target)
    return read_parquet_table(spark, target, loads.YELLOW_MONTH_TABLE_SCHEMA)


def load_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'load_zone_lookup')}/zones"
    loads.load_zone_lookup(spark, tables_dir, target)
    return loads.load_zone_lookup(spark, tables_dir, target)


def seed_payment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'seed_payment_lookup')}/payment_lookup"
    return loads.seed_payment_lookup(spark, tables_dir, target)


def append_monthly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'append_monthly_files')}/yellow_trips"
    return loads.append_monthly_files(spark, tables_dir, target)


def reload_reissued_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the reissued February file twice; the table is the same after each run."""
    target = f"{new_run_dir(spark, 'reload_reissued_file')}/yellow_trips"
    landed = read_table(spark, tables_dir, "yellow_trips")
    schema = loads.yellow_file_schema(spark, tables_dir, ["source_file", "fetched_at"])
    loads.reload_reissued_file(spark, tables_dir, target)
    newest = latest_downloads(landed.where(F.col("source_file") == loads.REISSUED_FILE))
    delete_insert(spark, loads.typed(newest, schema), target, schema, ["source_file"])
    return read_parquet_table(spark, target, schema)


# ------------------------------------------------------------- revenue mart

def revenue_mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mart_rows(build_mart(spark, tables_dir, LayerRun(spark, "revenue_mart_rows")))


def zone_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = build_mart(spark, tables_dir, LayerRun(spark, "zone_revenue_ranking"))
    return analytics.zone_revenue_ranking(mart)


def monthly_trip_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = build_mart(spark, tables_dir, LayerRun(spark, "monthly_trip_total"))
    return analytics.monthly_trip_total(mart)


def upsert_zone_revenue(spark: SparkSession, tables_dir: str,
                        file_name: str = loads.REISSUED_FILE,
                        month: str = "2024-02-01") -> DataFrame:
    """Merge one recomputed month of the mart into a mart built before a reissue.

    The target is the mart without the reissued file's latest download; the
    source is that month recomputed from every download.  The merge runs twice.
    """
    run = LayerRun(spark, "upsert_zone_revenue")
    raw = build_raw(spark, tables_dir, run)
    latest = raw.where(F.col("source_file") == file_name).agg(F.max("extracted_at").cast("string")).first()[0]
    before = raw.where(~((F.col("source_file") == file_name)
                         & (F.col("extracted_at") == F.lit(latest).cast("timestamp_ntz"))))
    zones = read_table(spark, tables_dir, "taxi_zones")
    payments = read_table(spark, tables_dir, "payment_types")
    staged_before = layers.stage_trips(before, payments, "2024-01-01 00:00:00", "2024-07-01 00:00:00")
    target = run.path("mart")
    layers.materialize_mart(layers.monthly_zone_revenue(staged_before, zones), target)
    staged_all = build_staged(spark, tables_dir, run, raw)
    source = layers.monthly_zone_revenue(staged_all, zones) \
        .where(F.col("revenue_month") == F.lit(month).cast("date"))
    source_path = run.path("mart_changes")
    source.write.mode("overwrite").parquet(source_path)
    changes = read_parquet_table(spark, source_path, ZONE_REVENUE_SCHEMA)
    for _ in range(2):
        merge_upsert(spark, changes, target, ZONE_REVENUE_SCHEMA, ZONE_REVENUE_KEY,
                     ["revenue_month"])
    return read_parquet_table(spark, target, ZONE_REVENUE_SCHEMA)


# ------------------------------------------------------------- staged view

def staged_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored staging view over the raw and seed tables; returns the view's rows."""
    run = LayerRun(spark, "define_staged_view")
    build_raw(spark, tables_dir, run)
    raw_name, pay_name = run.table_name("raw_trips"), run.table_name("payment_lookup")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {raw_name}")
    spark.sql(f"CREATE TABLE {raw_name} ({cols}) USING parquet "
              f"PARTITIONED BY (taxi_type, source_file) LOCATION '{run.raw_path}'")
    spark.sql(f"ALTER TABLE {raw_name} RECOVER PARTITIONS")
    seed_path = run.path("payment_lookup")
    loads.seed_payment_lookup(spark, tables_dir, seed_path)
    spark.sql(f"DROP TABLE IF EXISTS {pay_name}")
    spark.sql(f"CREATE TABLE {pay_name} USING parquet LOCATION '{seed_path}'")
    return define_staged_view(spark, run.table_name("staged_trips_view"), raw_name, pay_name)


# ------------------------------------------------------------- CSV files

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_text.infer_types(_lines(spark, tables_dir))


def read_csv_as_text(spark: SparkSession, tables_dir: str,
                     file_name: str = "yellow_tripdata_2023-11.csv") -> DataFrame:
    """One CSV file, every column text; wrong field counts set aside."""
    rows, aside = csv_text.read_as_text(_lines(spark, tables_dir), file_name)
    aside.write.mode("append").parquet(f"{new_run_dir(spark, 'read_csv_as_text')}/set_aside")
    return rows


def file_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_text.file_size_profile(_lines(spark, tables_dir))


def parse_trip_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = f"{new_run_dir(spark, 'parse_trip_csv')}/quarantine"
    return csv_loads.parse_trip_csv(spark, _lines(spark, tables_dir), quarantine)


def load_month_idempotent(spark: SparkSession, tables_dir: str, service: str = "yellow",
                          month: str = "2023-10") -> DataFrame:
    """Load one CSV month twice into an empty table; the second run adds nothing."""
    run = new_run_dir(spark, "load_month_idempotent")
    lines = _lines(spark, tables_dir)
    for _ in range(2):
        csv_loads.load_month_idempotent(spark, lines, f"{run}/{service}_trips", f"{run}/stage",
                                        f"{run}/quarantine", service, month)
    return read_parquet_table(spark, f"{run}/{service}_trips", csv_loads.loaded_schema(service))


def _backfilled(spark: SparkSession, tables_dir: str, job: str, service: str = "yellow") -> DataFrame:
    run = new_run_dir(spark, job)
    csv_loads.backfill_months(spark, _lines(spark, tables_dir), f"{run}/{service}_trips",
                              f"{run}/quarantine", service)
    return read_parquet_table(spark, f"{run}/{service}_trips", csv_loads.loaded_schema(service))


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow July-December 2023 loaded idempotently in month order."""
    return _backfilled(spark, tables_dir, "backfill_months")


def rows_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled yellow rows whose file name contains '2023-11'."""
    return csv_loads.rows_by_source_file(_backfilled(spark, tables_dir, "rows_by_source_file"))


def convert_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "convert_csv_to_parquet")
    return csv_loads.convert_year_to_parquet(spark, _lines(spark, tables_dir),
                                             f"{run}/trips", f"{run}/quarantine")
