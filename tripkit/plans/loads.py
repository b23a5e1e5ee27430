"""Loads of landed monthly Parquet files into tables, and table layouts.

Every load reads each file at its latest download unless stated otherwise,
writes under the run folder it is given and reads its result back.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.time import months_touched
from tripkit.operators.quality import Check, not_null, run_checks
from tripkit.operators.tables import (append_rows, create_table_if_absent, delete_insert,
                                      read_parquet_table, replace_table)
from tripkit.schemas import (PAYMENT_LOOKUP_SCHEMA, SERVICES, TRIP_COLUMNS, TRIP_TABLES,
                             YELLOW_MONTH_TABLE_SCHEMA, YELLOW_TRIP_COLUMNS, ZONE_SCHEMA)
from tripkit.sources.tables import (first_downloads, latest_downloads, month_file_name,
                                    read_table, table_path)
from tripkit.sources.trip_files import read_month_files

log = logging.getLogger(__name__)

YELLOW_2024_FILES = [month_file_name("yellow", f"2024-{m:02d}") for m in range(1, 7)]


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_yellow_month_table(spark: SparkSession, tables_dir: str, target: str,
                            month: str = "2024-01") -> dict:
    """Replace the target with one yellow month file, typed by the declared schema."""
    landed = read_table(spark, tables_dir, "yellow_trips")
    rows = typed(latest_downloads(landed.where(
        F.col("source_file") == month_file_name("yellow", month))), YELLOW_MONTH_TABLE_SCHEMA)
    read_count = rows.count()
    replace_table(rows, target)
    written = read_parquet_table(spark, target, YELLOW_MONTH_TABLE_SCHEMA).count()
    if read_count != written:
        raise RuntimeError(f"read {read_count} rows but the table holds {written}")
    log.info("yellow %s: %d rows read, %d written", month, read_count, written)
    return {"rows_read": read_count, "rows_written": written}


def load_zone_lookup(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Replace the zone table with the typed lookup; text kept exactly."""
    replace_table(typed(read_table(spark, tables_dir, "taxi_zones"), ZONE_SCHEMA), target)
    return read_parquet_table(spark, target, ZONE_SCHEMA)


SEED_CHECKS = not_null("payment_type_id") + [Check("payment_type_id", "unique")] + \
    not_null("payment_type_name")


def seed_payment_lookup(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Replace the payment seed table and check its key and names."""
    replace_table(typed(read_table(spark, tables_dir, "payment_types"), PAYMENT_LOOKUP_SCHEMA),
                  target)
    seed = read_parquet_table(spark, target, PAYMENT_LOOKUP_SCHEMA)
    failed = run_checks(seed, "ingestion.payment_lookup", SEED_CHECKS).where(~F.col("passed"))
    for row in failed.collect():
        log.warning("seed check failed: %s %s (%d)", row.column_name, row.check_name,
                    row.violations)
    return seed


APPENDED_SCHEMA = T.StructType(
    [f for f in YELLOW_MONTH_TABLE_SCHEMA.fields]
    + [T.StructField("source_file", T.StringType())])


def yellow_file_schema(spark: SparkSession, tables_dir: str, extra: Sequence[str]) -> T.StructType:
    landed = read_table(spark, tables_dir, "yellow_trips").schema
    by_name = {f.name: f for f in landed.fields}
    return T.StructType([by_name[c] for c in YELLOW_TRIP_COLUMNS] + [by_name[c] for c in extra])


def _chosen_files(landed: DataFrame, files: Sequence[str] | None) -> DataFrame:
    """The rows of the listed files, or all rows without a list."""
    return landed if files is None else landed.where(F.col("source_file").isin(list(files)))


def append_monthly_files(spark: SparkSession, tables_dir: str, target: str,
                         files: Sequence[str] = YELLOW_2024_FILES) -> DataFrame:
    """Append listed files (latest downloads) to one table, conformed by name.

    The files are read in one multi-file scan and appended in one write.
    """
    schema = yellow_file_schema(spark, tables_dir, ["source_file"])
    create_table_if_absent(spark, target, schema)
    landed = read_table(spark, tables_dir, "yellow_trips").where(F.col("source_file").isin(list(files)))
    append_rows(typed(latest_downloads(landed), schema), target)
    return read_parquet_table(spark, target, schema)


def materialize_trip_table(spark: SparkSession, tables_dir: str, native_path: str,
                           external_name: str, native_name: str,
                           files: Sequence[str] | None = YELLOW_2024_FILES) -> tuple[DataFrame, DataFrame]:
    """An external table over the landed file in place, and a native copy.

    Returns (external rows, native rows), both restricted to the latest
    download of each listed file (of every file when `files` is None).
    """
    spark.sql(f"DROP TABLE IF EXISTS {external_name}")
    spark.sql(f"CREATE TABLE {external_name} USING parquet "
              f"LOCATION '{table_path(tables_dir, 'yellow_trips')}'")
    schema = yellow_file_schema(spark, tables_dir, ["source_file"])
    external = typed(latest_downloads(_chosen_files(spark.table(external_name), files)), schema)
    spark.sql(f"DROP TABLE IF EXISTS {native_name}")
    external.write.mode("overwrite").option("path", native_path).saveAsTable(native_name)
    native = spark.table(native_name).select(*schema.fieldNames())
    return external, native


def partition_by_dropoff_day(spark: SparkSession, tables_dir: str, target: str,
                             files: Sequence[str] | None = YELLOW_2024_FILES) -> DataFrame:
    """Write the yellow trips partitioned by drop-off date, sorted by vendor inside.

    Range partitioning on (date, vendor, drop-off time) spreads a busy day over
    several tasks; each task sorts its rows, so every file is clustered by
    vendor within its date folder.
    """
    landed = _chosen_files(read_table(spark, tables_dir, "yellow_trips"), files)
    rows = latest_downloads(landed).select(
        *YELLOW_TRIP_COLUMNS, F.to_date("tpep_dropoff_datetime").alias("dropoff_date"))
    laid_out = rows.repartitionByRange("dropoff_date", "VendorID", "tpep_dropoff_datetime") \
        .sortWithinPartitions("dropoff_date", "VendorID")
    replace_table(laid_out, target, ["dropoff_date"])
    return read_partitioned_trips(spark, tables_dir, target)


def read_partitioned_trips(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    schema = T.StructType(yellow_file_schema(spark, tables_dir, []).fields
                          + [T.StructField("dropoff_date", T.DateType())])
    return read_parquet_table(spark, target, schema)


def write_repartitioned(spark: SparkSession, tables_dir: str, target: str,
                        month: str = "2024-06", files: int = 4) -> DataFrame:
    """Rewrite one yellow month as exactly `files` balanced Parquet files.

    Round-robin repartitioning balances row counts; the file count is checked
    from the written files' metadata.
    """
    landed = read_table(spark, tables_dir, "yellow_trips")
    rows = latest_downloads(landed.where(F.col("source_file") == month_file_name("yellow", month)))
    replace_table(rows.select(*YELLOW_TRIP_COLUMNS).repartition(files), target)
    written = spark.read.parquet(target)
    per_file = written.groupBy(F.col("_metadata.file_path")).count().collect()
    counts = sorted(r["count"] for r in per_file)
    total = sum(counts)
    if counts and (len(counts) != min(files, total) or counts[-1] - counts[0] > 0.01 * total + 1):
        raise RuntimeError(f"expected {files} balanced files, found row counts {counts}")
    log.info("%s rewritten as %d files: %s", month, len(counts), counts)
    return written.select(*YELLOW_TRIP_COLUMNS)


def publish_verified(spark: SparkSession, tables_dir: str, dest: str, attempts: int = 3,
                     fail_on_unverified: bool = True) -> DataFrame:
    """Copy every monthly file (latest download) to `dest` and verify each copy.

    One write per service lays each file out as its own folder; a failed write
    is retried up to `attempts` times.  Row counts of source and copy are
    compared per file.
    """
    results = []
    for service, table in TRIP_TABLES.items():
        rows = latest_downloads(read_table(spark, tables_dir, table))
        copy_path = f"{dest}/{service}"
        copied = False
        for attempt in range(1, attempts + 1):
            try:
                replace_table(rows.select(*TRIP_COLUMNS[service], "source_file"), copy_path,
                              ["source_file"])
                copied = True
                break
            except Exception as exc:
                log.warning("copy of %s failed (attempt %d/%d): %s", service, attempt, attempts, exc)
                time.sleep(min(2 ** attempt, 30))
        source_counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_source"))
        if copied:
            published = spark.read.parquet(copy_path).groupBy("source_file") \
                .agg(F.count(F.lit(1)).alias("rows_published"))
            joined = source_counts.join(published, "source_file", "left")
        else:
            joined = source_counts.withColumn("rows_published", F.lit(None).cast("bigint"))
        results.append(joined)
    out = results[0].unionByName(results[1])
    out = out.withColumn("verified", F.coalesce(F.col("rows_published") == F.col("rows_source"),
                                                F.lit(False)))
    out = out.select("source_file", "rows_source", "rows_published", "verified")
    unverified = out.where(~F.col("verified")).select("source_file").collect()
    if unverified and fail_on_unverified:
        raise RuntimeError(f"unverified copies: {[r[0] for r in unverified]}")
    return out


REISSUED_FILE = "yellow_tripdata_2024-02.parquet"


def reload_reissued_file(spark: SparkSession, tables_dir: str, target: str,
                         file_name: str = REISSUED_FILE,
                         files: Sequence[str] = YELLOW_2024_FILES) -> DataFrame:
    """Replace every row of a reissued file in an appended table by its new download.

    The appended table is partitioned by source file, so the change is one
    partition overwrite: delete and insert of that file's rows together.
    """
    landed = read_table(spark, tables_dir, "yellow_trips")
    schema = yellow_file_schema(spark, tables_dir, ["source_file", "fetched_at"])
    first = first_downloads(landed.where(F.col("source_file").isin(list(files))))
    create_table_if_absent(spark, target, schema, ["source_file"])
    append_rows(typed(first, schema), target, ["source_file"])
    newest = latest_downloads(landed.where(F.col("source_file") == file_name))
    delete_insert(spark, typed(newest, schema), target, schema, ["source_file"])
    return read_parquet_table(spark, target, schema)


# Target columns of the month files of both services: the names each may have, and its type.
MONTH_FILE_COLUMNS = {
    "vendor_id": (["VendorID"], T.IntegerType()),
    "pickup_datetime": (["tpep_pickup_datetime", "lpep_pickup_datetime"], T.TimestampNTZType()),
    "dropoff_datetime": (["tpep_dropoff_datetime", "lpep_dropoff_datetime"], T.TimestampNTZType()),
    "pu_location_id": (["PULocationID"], T.IntegerType()), "do_location_id": (["DOLocationID"], T.IntegerType()),
    "passenger_count": (["passenger_count"], T.LongType()), "ratecode_id": (["RatecodeID"], T.LongType()),
    "payment_type": (["payment_type"], T.LongType()),
    **{name: ([name], T.DoubleType()) for name in
       ("trip_distance", "fare_amount", "total_amount", "congestion_surcharge", "airport_fee")}}


def load_month_files(spark: SparkSession, folder: str, table_path: str, start: str, end: str) -> list[str]:
    """Load the monthly Parquet files of both services in `folder` as one table.

    Column types, names and order may drift from month to month.  Returns the month files
    of [start, end] that are missing.
    """
    rows = read_month_files(spark, folder, MONTH_FILE_COLUMNS)
    service = F.regexp_extract("source_file", r"^([a-z]+)_", 1)
    replace_table(rows.select(service.alias("taxi_type"), "source_file", *MONTH_FILE_COLUMNS), table_path)
    found = {r[0] for r in spark.read.parquet(table_path).select("source_file").distinct().collect()}
    missing = [name for service in SERVICES for month in months_touched(start, end)
               if (name := month_file_name(service, month)) not in found]
    for name in missing:
        log.warning("month file %s is missing", name)
    return missing
