"""Per-file reports over the landed monthly files: repeats, out-of-month
pickups, reissue differences and the month manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.time import month_manifest
from tripkit.schemas import PICKUP, SERVICES, TRIP_COLUMNS, TRIP_TABLES, YELLOW_TRIP_COLUMNS
from tripkit.sources.tables import first_downloads, latest_downloads, read_table


def duplicate_rows(trips: DataFrame, data_columns: Sequence[str]) -> DataFrame:
    """Per source_file: rows, distinct rows over `data_columns` and the repeats."""
    groups = trips.groupBy("source_file", *data_columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows")) \
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats within each monthly file of both services (latest downloads)."""
    parts = [duplicate_rows(latest_downloads(read_table(spark, tables_dir, TRIP_TABLES[s])),
                            TRIP_COLUMNS[s]) for s in SERVICES]
    return parts[0].unionByName(parts[1])


def out_of_month(trips: DataFrame, pickup: str) -> DataFrame:
    """Per file: rows, pickups before / at-or-after the file's month, pickup range."""
    month_start = F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1),
                           F.lit("-01 00:00:00")).try_cast("timestamp_ntz")
    rows = trips.select("source_file", pickup, month_start.alias("_start"))
    after = F.col("_start") + F.expr("INTERVAL 1 MONTH")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pickup) < F.col("_start")).alias("before_month"),
        F.count_if(F.col(pickup) >= after).alias("after_month"),
        F.min(pickup).alias("min_pickup"), F.max(pickup).alias("max_pickup"))


def out_of_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup falls outside their file's month, per file of both services."""
    parts = [out_of_month(latest_downloads(read_table(spark, tables_dir, TRIP_TABLES[s])),
                          PICKUP[s]) for s in SERVICES]
    return parts[0].unionByName(parts[1])


def download_diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose multiplicity differs between two downloads ('added' / 'removed')."""
    tagged = old.select(*columns, F.lit(-1).alias("_d")).unionByName(
        new.select(*columns, F.lit(1).alias("_d")))
    net = tagged.groupBy(*columns).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
                      *columns, F.abs("_net").cast("bigint").alias("copies"))


def reissued_file_diff(spark: SparkSession, tables_dir: str,
                       file_name: str = "yellow_tripdata_2024-02.parquet") -> DataFrame:
    """Rows added and removed between a reissued file's first and latest download."""
    rows = read_table(spark, tables_dir, "yellow_trips").where(F.col("source_file") == file_name)
    return download_diff(first_downloads(rows), latest_downloads(rows), YELLOW_TRIP_COLUMNS)


def missing_month_files(spark: SparkSession, tables_dir: str,
                        services: Sequence[str] = SERVICES, start: str = "2024-01-01",
                        end: str = "2024-06-30") -> DataFrame:
    """Expected month files of the services over the closed range, marked present or not."""
    manifest = month_manifest(spark, services, start, end)
    seen = None
    for s in services:
        files = read_table(spark, tables_dir, TRIP_TABLES[s]).select(
            F.lit(s).alias("service"), F.col("source_file").alias("file_name")).distinct()
        seen = files if seen is None else seen.unionByName(files)
    marked = manifest.join(seen.withColumn("present", F.lit(True)), ["service", "file_name"], "left")
    return marked.select("service", "month", "file_name",
                         F.coalesce("present", F.lit(False)).alias("present"))
