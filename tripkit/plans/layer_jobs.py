"""Runnable jobs of the layered pipeline, each taking (spark, tables_dir).

Each job builds its layers in a fresh folder under the session's
`spark.checkpoint.dir` and returns the table it is about, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.quality import run_checks
from tripkit.operators.tables import read_parquet_table
from tripkit.plans import layers
from tripkit.schemas import DAILY_REPORT_SCHEMA, STAGED_TRIP_SCHEMA, ZONE_REVENUE_SCHEMA
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_START, RAW_END = "2024-01-01", "2024-06-30"
STAGE_START, STAGE_END = "2024-01-01 00:00:00", "2024-07-01 00:00:00"
REPORT_START, REPORT_END = "2024-01-01", "2024-07-01"


class LayerRun:
    """The folders and catalog names of one pipeline run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.dir = new_run_dir(spark, job)
        self.suffix = uuid.uuid4().hex[:8]
        self.raw_path = f"{self.dir}/raw_trips"

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def table_name(self, name: str) -> str:
        return f"{name}_{self.suffix}"


def build_raw(spark: SparkSession, tables_dir: str, run: LayerRun) -> DataFrame:
    layers.ingest_raw_trips(spark, tables_dir, run.raw_path, RAW_START, RAW_END)
    return layers.read_raw(spark, run.raw_path)


def build_staged(spark: SparkSession, tables_dir: str, run: LayerRun,
                 raw: DataFrame | None = None) -> DataFrame:
    raw = raw if raw is not None else build_raw(spark, tables_dir, run)
    payments = read_table(spark, tables_dir, "payment_types")
    staged = layers.stage_trips(raw, payments, STAGE_START, STAGE_END)
    table = layers.staged_table(spark, run.table_name("staged_trips"), run.path("staged_trips"))
    layers.write_staged(spark, staged, table, STAGE_START, STAGE_END)
    result = table.read().select(*STAGED_TRIP_SCHEMA.fieldNames())
    checks = layers.run_staging_checks(result).where(~F.col("passed")).collect()
    for row in checks:
        log.warning("staging check failed: %s %s: %d", row.column_name, row.check_name,
                    row.violations)
    return result


def build_report(spark: SparkSession, tables_dir: str, run: LayerRun) -> DataFrame:
    staged = build_staged(spark, tables_dir, run)
    report = layers.daily_trip_report(staged, REPORT_START, REPORT_END)
    table = layers.report_table(spark, run.table_name("trips_report"), run.path("trips_report"))
    layers.write_report(spark, report, table, REPORT_START, REPORT_END)
    result = table.read().select(*DAILY_REPORT_SCHEMA.fieldNames())
    for row in layers.run_report_checks(result).where(~F.col("passed")).collect():
        log.warning("report check failed: %s %s: %d", row.column_name, row.check_name,
                    row.violations)
    return result.orderBy(F.col("trip_date").desc(), "taxi_type", "payment_type_name")


def build_mart(spark: SparkSession, tables_dir: str, run: LayerRun,
               staged: DataFrame | None = None, name: str = "monthly_zone_revenue") -> DataFrame:
    staged = staged if staged is not None else build_staged(spark, tables_dir, run)
    zones = read_table(spark, tables_dir, "taxi_zones")
    path = run.path(name)
    layers.materialize_mart(layers.monthly_zone_revenue(staged, zones), path)
    return read_parquet_table(spark, path, ZONE_REVENUE_SCHEMA)


# ------------------------------------------------------------------ jobs

def run_ingest_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw table of January-June 2024, both services, every download."""
    return build_raw(spark, tables_dir, LayerRun(spark, "ingest_raw_trips"))


def run_stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips of January-June 2024 built from a fresh raw table."""
    return build_staged(spark, tables_dir, LayerRun(spark, "stage_trips"))


def run_daily_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report of January-June 2024: raw -> staged -> report."""
    return build_report(spark, tables_dir, LayerRun(spark, "daily_trip_report"))


def run_staging_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared checks of the staged trips, one row per check."""
    staged = build_staged(spark, tables_dir, LayerRun(spark, "staging_quality_checks"))
    return layers.run_staging_checks(staged)


def run_report_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared checks of the daily report, one row per check."""
    report = build_report(spark, tables_dir, LayerRun(spark, "report_quality_checks"))
    return layers.run_report_checks(report)


def run_extended_trip_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, accepted-value and custom checks of the staged trips."""
    staged = build_staged(spark, tables_dir, LayerRun(spark, "extended_trip_checks"))
    names = [r[0] for r in read_table(spark, tables_dir, "payment_types")
             .select("payment_type_name").collect()]
    return run_checks(staged, layers.STAGING_TABLE, layers.extended_staging_checks(names))


def run_monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart, materialized as a table partitioned by month."""
    return build_mart(spark, tables_dir, LayerRun(spark, "monthly_zone_revenue"))
