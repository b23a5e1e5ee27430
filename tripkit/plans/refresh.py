"""Carrying changed files through the layers, and accounting for what staging leaves out."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.time import ntz_literal
from tripkit.operators.dedup import newest_first
from tripkit.operators.lookup import with_payment_name
from tripkit.operators.tables import IntervalTable, append_rows
from tripkit.plans import layers
from tripkit.plans.layer_jobs import (RAW_END, RAW_START, REPORT_END, REPORT_START, STAGE_END, STAGE_START, LayerRun,
                                      build_raw)
from tripkit.plans.loads import REISSUED_FILE
from tripkit.schemas import STAGED_KEY, STAGED_TRIP_SCHEMA
from tripkit.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_GROUP = ["trip_date", "taxi_type", "payment_type_name"]


def pickup_of(raw: DataFrame) -> Column:
    """Pickup time of a raw row of either service."""
    return F.coalesce(raw["tpep_pickup_datetime"], raw["lpep_pickup_datetime"])


def _trip_groups(staged: DataFrame, name: str) -> DataFrame:
    """Per report group the number of trips and a sum over hashes of whole trips.

    Equal groups have equal sums; different ones agree by accident once in 2^64 cases.
    """
    whole = F.xxhash64(*STAGED_TRIP_SCHEMA.fieldNames()).cast("decimal(20,0)")
    return (staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type", "payment_type_name")
            .agg(F.struct(F.count(F.lit(1)), F.sum(whole)).alias(name)))


def changed_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report groups whose staged trips differ between two states of the staged table."""
    both = _trip_groups(before, "before").join(_trip_groups(after, "after"), REPORT_GROUP, "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(*REPORT_GROUP)


class Layers:
    """Raw, staged and report tables of one run; staged and report tables by day."""

    def __init__(self, spark: SparkSession, tables_dir: str, run: LayerRun):
        self.spark, self.run = spark, run
        self.payments = read_table(spark, tables_dir, "payment_types")
        self.staged = layers.staged_table(spark, run.table_name("staged_trips"), run.path("staged_trips"), "day")
        self.report = layers.report_table(spark, run.table_name("trips_report"), run.path("trips_report"), "day")

    def stage(self, raw: DataFrame, start: str = STAGE_START, end: str = STAGE_END) -> DataFrame:
        rows = layers.stage_trips(raw, self.payments, start, end)
        return rows.withColumn("pickup_period", self.staged.period_of("pickup_datetime"))

    def summarize(self, staged: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
        return layers.daily_trip_report(staged, start, end).withColumn("trip_period", F.col("trip_date"))

    def check(self, days: list[dt.date] | None = None) -> None:
        """Log every declared check that the staged or report table fails, or that its rows of `days` fail.

        Each check counts single rows or repeats of a key that holds the day, so days can be checked apart.
        """
        staged, report = (table.read() if days is None else _rows_of(table, days) for table in (self.staged, self.report))
        results = layers.run_staging_checks(staged).unionByName(layers.run_report_checks(report))
        for row in results.where(~F.col("passed")).collect():
            log.warning("check failed: %s %s: %d", row.column_name, row.check_name, row.violations)


def _days(df: DataFrame, col: str) -> list[dt.date]:
    """Distinct dates of a column; a few thousand at most, as trips are staged by range."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _rows_of(table: IntervalTable, days: list[dt.date]) -> DataFrame:
    return table.read().where(F.col(table.period_col).isin(days))


def refresh_after_append(tables: Layers, appended: DataFrame) -> DataFrame:
    """Renew what depends on rows just appended to the raw table; returns the changed report groups.

    A trip's key holds its pickup time, so new rows can only change staged trips of their
    own pickup dates.  Those dates are staged again and compared; only dates with a real
    change are replaced, and only their report rows are computed again.
    """
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in (STAGE_START, STAGE_END))
    touched = appended.select(pickup_of(appended).alias("pickup")).where((F.col("pickup") >= lo) & (F.col("pickup") < hi))
    days = _days(touched.select(F.to_date("pickup").alias("day")), "day")
    raw = layers.read_raw(tables.spark, tables.run.raw_path)
    restaged = tables.staged.write_aside(tables.stage(raw.where(F.to_date(pickup_of(raw)).isin(days))))
    groups_path = tables.run.path("changed_groups")
    changed_groups(_rows_of(tables.staged, days), tables.staged.read_aside(restaged)).write.parquet(groups_path)
    groups = tables.spark.read.parquet(groups_path)
    changed = _days(groups, "trip_date")
    old_path = tables.run.path("old_report")
    _rows_of(tables.report, changed).write.parquet(old_path)
    old = tables.spark.read.schema(tables.report.schema).parquet(old_path)
    tables.staged.publish(restaged, changed)
    tables.report.replace_periods(tables.summarize(_rows_of(tables.staged, changed)), changed)

    def totals(report: DataFrame, state: str) -> DataFrame:
        return report.select(*REPORT_GROUP, *[F.col(c).alias(f"{state}_{c}") for c in ("total_trips", "total_amount")])

    return (groups.join(totals(old, "old"), REPORT_GROUP, "left")
            .join(totals(_rows_of(tables.report, changed), "new"), REPORT_GROUP, "left")
            .fillna(0, ["old_total_trips", "new_total_trips"])
            .select(*REPORT_GROUP, "old_total_trips", "new_total_trips", "old_total_amount", "new_total_amount"))


def refresh_after_reissue(spark: SparkSession, tables_dir: str, file_name: str = REISSUED_FILE) -> DataFrame:
    """Report rows that change when later downloads of a month file reach tables built from its first."""
    run = LayerRun(spark, "refresh_after_reissue")
    tables = Layers(spark, tables_dir, run)
    rows, _ = layers.raw_rows(spark, tables_dir, RAW_START, RAW_END)
    first = rows.where(F.col("source_file") == file_name).agg(F.min("extracted_at").cast("string")).first()[0]
    is_later = (F.col("source_file") == file_name) & (F.col("extracted_at") > F.lit(first).cast("timestamp_ntz"))
    append_rows(rows.where(~F.coalesce(is_later, F.lit(False))), run.raw_path, layers.RAW_PARTITIONS)
    tables.staged.replace_periods(tables.stage(layers.read_raw(spark, run.raw_path)), [])
    tables.report.replace_periods(tables.summarize(tables.staged.read()), [])
    later = rows.where(is_later)
    append_rows(later, run.raw_path, layers.RAW_PARTITIONS)
    changes = refresh_after_append(tables, later)
    tables.check()
    return changes


def staging_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file download, what became of its raw rows in staging."""
    raw = build_raw(spark, tables_dir, LayerRun(spark, "staging_row_audit"))
    return audit_staging(raw, read_table(spark, tables_dir, "payment_types"), STAGE_START, STAGE_END)


def audit_staging(raw: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Rows per download: missing a value, out of range, superseded, of unnamed payment, staged.

    Each trip key is reduced to its chosen row by an aggregate; rows that lost are the
    download's eligible rows less those chosen, so no key's rows are ever gathered.
    """
    download = ["taxi_type", "source_file", "extracted_at"]
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    rows = raw.select(
        pickup_of(raw).alias("pickup_datetime"), F.coalesce("tpep_dropoff_datetime", "lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("pu_location_id").alias("pickup_location_id"), F.col("do_location_id").alias("dropoff_location_id"), "fare_amount",
        "payment_type", "passenger_count", "trip_distance", "total_amount", *download)
    missing = F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull() | F.col("fare_amount").isNull() | F.col("payment_type").isNull()
    rows = rows.withColumn("state", F.when(missing, "missing").when((F.col("pickup_datetime") < lo) | (F.col("pickup_datetime") >= hi), "out")
                           .otherwise("eligible"))
    counts = rows.groupBy(*download).agg(F.count(F.lit(1)).alias("raw_rows"), *[
        F.count_if(F.col("state") == state).alias(name) for state, name in
        (("missing", "missing_value"), ("out", "out_of_range"), ("eligible", "eligible"))])
    order = [newest_first("extracted_at").alias("age"), "taxi_type", "payment_type", "passenger_count", "trip_distance", "total_amount",
             "source_file", "extracted_at"]
    chosen = (rows.where("state = 'eligible'").groupBy(*STAGED_KEY).agg(F.min(F.struct(*order)).alias("chosen")).select("chosen.*"))
    won = (with_payment_name(chosen, payments, "payment_type", "left").groupBy(*download)
           .agg(F.count_if(F.col("payment_type_name").isNull()).alias("unnamed_payment"), F.count("payment_type_name").alias("staged")))
    return (counts.join(won, download, "left").fillna(0, ["unnamed_payment", "staged"])
            .select(*download, "raw_rows", "missing_value", "out_of_range",
                    (F.col("eligible") - F.col("unnamed_payment") - F.col("staged")).alias("superseded"), "unnamed_payment", "staged"))


def staged_differences(scheduled: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days on which two staged tables differ, trips matched by their key.

    Both tables are reduced by key in one aggregate, in which a null equals a null.
    """
    payload = [c for c in STAGED_TRIP_SCHEMA.fieldNames() if c not in STAGED_KEY]

    def tagged(staged: DataFrame, own: str, other: str) -> DataFrame:
        row = F.struct(*payload)
        return staged.select(*STAGED_KEY, row.alias(own), F.lit(None).cast(staged.select(row.alias("r")).schema["r"].dataType).alias(other))

    trips = (tagged(scheduled, "scheduled", "rebuilt").unionByName(tagged(rebuilt, "rebuilt", "scheduled"))
             .groupBy(*STAGED_KEY).agg(F.max("scheduled").alias("scheduled"), F.max("rebuilt").alias("rebuilt")))
    old, new = F.col("scheduled"), F.col("rebuilt")
    days = trips.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count_if(old.isNull()).alias("missing_trips"), F.count_if(new.isNull()).alias("surplus_trips"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("outdated_trips"),
        F.sum("scheduled.total_amount").alias("scheduled_amount"), F.sum("rebuilt.total_amount").alias("rebuilt_amount"))
    return days.where("missing_trips + surplus_trips + outdated_trips > 0")


def monthly_schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose trips differ between month-by-month runs and a rebuild from all downloads.

    Each month's run, on the 10th of the next month, appends the downloads that have
    arrived, then stages, reports and checks its own month only.
    """
    run = LayerRun(spark, "monthly_schedule_gaps")
    tables = Layers(spark, tables_dir, run)
    rows, _ = layers.raw_rows(spark, tables_dir, RAW_START, RAW_END)
    # One row per download; naming the files that have arrived keeps a run's scan off all others.
    downloads = rows.where(F.col("extracted_at").isNotNull()).select("source_file", "extracted_at").distinct().collect()
    before = None
    for month in range(1, 7):
        start, end = (dt.datetime(2024, m, 1) for m in (month, month + 1))
        moment = end.replace(day=10)
        files = {d.source_file for d in downloads if d.extracted_at < moment and (before is None or d.extracted_at >= before)}
        arrived = rows.where(F.col("source_file").isin(files) & (F.col("extracted_at") < ntz_literal(moment)))
        if before is not None:
            arrived = arrived.where(F.col("extracted_at") >= ntz_literal(before))
        before = moment
        layers.append_by_pickup_month(arrived, run.raw_path, STAGE_START, STAGE_END)
        raw = layers.read_raw(spark, run.raw_path, start.date())
        tables.staged.replace_interval(tables.stage(raw, str(start), str(end)), start, end)
        days = [start.date() + dt.timedelta(days=n) for n in range((end - start).days)]
        tables.report.replace_interval(tables.summarize(_rows_of(tables.staged, days), str(start), str(end)), start, end)
        tables.check(days)
    return staged_differences(tables.staged.read(), layers.stage_trips(rows, tables.payments, STAGE_START, STAGE_END))
