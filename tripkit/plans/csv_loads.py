"""Loads of monthly CSV trip files held as text lines.

* parse: typed rows by position, invalid lines quarantined.
* idempotent month load: insert only rows whose fingerprint the target lacks.
* backfill: the idempotent load over a range of months as one job.
* conversion: a year of one service's files to Parquet partitioned by month.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.text import fingerprint
from tripkit.functions.time import months_touched
from tripkit.operators.tables import (append_rows, create_table_if_absent, read_parquet_table,
                                      replace_table)
from tripkit.schemas import (CSV_SCHEMAS, DROPOFF, GREEN_CSV_ANALYTIC_SCHEMA, PICKUP, SERVICES,
                             YELLOW_CSV_ANALYTIC_SCHEMA)
from tripkit.sources.csv_text import parse_lines
from tripkit.sources.tables import month_file_name
from tripkit.sources.trip_files import numbered_lines

log = logging.getLogger(__name__)


def fingerprint_columns(service: str) -> list[str]:
    """Fields of the surrogate key, in order."""
    return ["VendorID", PICKUP[service], DROPOFF[service], "PULocationID", "DOLocationID",
            "fare_amount", "trip_distance"]


def loaded_schema(service: str) -> T.StructType:
    """Target table of a service: key and file name, then the CSV columns."""
    head = [T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType())]
    return T.StructType(head + CSV_SCHEMAS[service].fields)


def quarantine(invalid: DataFrame, path: str) -> None:
    """Append set-aside lines (file, line number, text, reason)."""
    append_rows(invalid, path)


def with_fingerprint(valid: DataFrame, service: str) -> DataFrame:
    cols = CSV_SCHEMAS[service].fieldNames()
    return valid.select(fingerprint(valid, fingerprint_columns(service)).alias("unique_row_id"),
                        F.col("source_file").alias("filename"), *cols, "line_no")


def load_month_idempotent(spark: SparkSession, lines: DataFrame, target_path: str,
                          stage_path: str, quarantine_path: str, service: str = "yellow",
                          month: str = "2023-10") -> int:
    """Load one month file into the service's table, inserting only unseen fingerprints.

    The target is created if absent; the file is staged (the stage emptied
    first); invalid lines are quarantined; lines repeated inside the file are
    all inserted.  Returns the number of inserted rows.
    """
    schema = loaded_schema(service)
    create_table_if_absent(spark, target_path, schema)
    file_name = month_file_name(service, month, "csv")
    valid, invalid = parse_lines(lines.where(F.col("source_file") == file_name), CSV_SCHEMAS[service])
    quarantine(invalid, quarantine_path)
    replace_table(with_fingerprint(valid, service).select(*schema.fieldNames()), stage_path)
    staged = read_parquet_table(spark, stage_path, schema)
    seen = read_parquet_table(spark, target_path, schema).select("unique_row_id")
    written = Observation("new rows")
    new_rows = staged.join(seen, "unique_row_id", "left_anti")
    append_rows(new_rows.observe(written, F.count(F.lit(1)).alias("rows")), target_path)
    inserted = written.get["rows"]
    log.info("%s: %d rows inserted into %s", file_name, inserted, target_path)
    return inserted


def backfill_months(spark: SparkSession, lines: DataFrame, target_path: str,
                    quarantine_path: str, service: str = "yellow", first: str = "2023-07",
                    last: str = "2023-12") -> dict[str, int]:
    """The idempotent month load over [first, last] in one job.

    A fingerprint is inserted from the earliest month whose file holds it (all
    its copies there) unless the target already has it, which equals loading
    the months one by one in order.  Returns rows inserted per file.
    """
    schema = loaded_schema(service)
    create_table_if_absent(spark, target_path, schema)
    names = [month_file_name(service, m, "csv") for m in months_touched(first + "-01", last + "-01")]
    valid, invalid = parse_lines(lines.where(F.col("source_file").isin(names)), CSV_SCHEMAS[service])
    quarantine(invalid, quarantine_path)
    keyed = with_fingerprint(valid, service)
    seen = read_parquet_table(spark, target_path, schema).select("unique_row_id")
    unseen = keyed.join(seen, "unique_row_id", "left_anti")
    # File names sort by month; the earliest file per fingerprint is an
    # aggregate, reduced map-side, and joined back on (fingerprint, file).
    earliest = unseen.groupBy("unique_row_id").agg(F.min("filename").alias("filename"))
    new_rows = unseen.join(earliest, ["unique_row_id", "filename"], "left_semi") \
        .select(*schema.fieldNames())
    inserted = Observation("new rows")
    append_rows(new_rows.observe(inserted, *[F.count_if(F.col("filename") == name).alias(name) for name in names]), target_path)
    per_file = {name: n for name, n in inserted.get.items() if n}
    log.info("backfill %s..%s rows inserted per file: %s", first, last, per_file)
    return per_file


def convert_year_to_parquet(spark: SparkSession, lines: DataFrame, out_path: str,
                            quarantine_path: str, service: str = "yellow",
                            year: int = 2023) -> DataFrame:
    """A year of one service's CSV files as typed Parquet under service=/month=."""
    names = [month_file_name(service, f"{year}-{m:02d}", "csv") for m in range(1, 13)]
    valid, invalid = parse_lines(lines.where(F.col("source_file").isin(names)), CSV_SCHEMAS[service])
    quarantine(invalid, quarantine_path)
    rows = valid.select(*CSV_SCHEMAS[service].fieldNames(), F.lit(service).alias("service"),
                        F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("month"))
    replace_table(rows, out_path, ["service", "month"])
    schema = T.StructType(CSV_SCHEMAS[service].fields + [T.StructField("service", T.StringType()),
                                                        T.StructField("month", T.StringType())])
    return read_parquet_table(spark, out_path, schema)


def parse_trip_csv(spark: SparkSession, lines: DataFrame, quarantine_path: str,
                   file_name: str = "yellow_tripdata_2023-10.csv",
                   schema: T.StructType = YELLOW_CSV_ANALYTIC_SCHEMA) -> DataFrame:
    """Typed rows of one CSV file; invalid lines quarantined with file, number and text."""
    own = lines.where(F.col("source_file") == file_name)
    valid, invalid = parse_lines(own, schema)
    seen = Observation("invalid lines")
    quarantine(invalid.observe(seen, F.count(F.lit(1)).alias("lines")), quarantine_path)
    bad = seen.get["lines"]
    log.info("%s: %d valid lines, %d invalid ones quarantined", file_name,
             own.where("line_no <> 1").count() - bad, bad)
    return valid.select(*schema.fieldNames())


ANALYTIC_SCHEMAS = {"yellow": YELLOW_CSV_ANALYTIC_SCHEMA, "green": GREEN_CSV_ANALYTIC_SCHEMA}


def load_csv_files(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, lines_path: str) -> DataFrame:
    """Load a folder of plain and gzip CSV files of both services into one typed table.

    Each row keeps its file and line number.  Invalid lines are quarantined; returns the
    number of valid and invalid lines per file.
    """
    lines = numbered_lines(spark, folder, lines_path)
    for service in SERVICES:
        own = lines.where(F.col("source_file").startswith(f"{service}_"))
        valid, invalid = parse_lines(own, ANALYTIC_SCHEMAS[service])
        append_rows(valid.select(
            "source_file", F.col("line_no").alias("line_number"), F.lit(service).alias("taxi_type"),
            F.col("VendorID").alias("vendor_id"), F.col(PICKUP[service]).alias("pickup_datetime"),
            F.col(DROPOFF[service]).alias("dropoff_datetime"), F.col("PULocationID").alias("pu_location_id"),
            F.col("DOLocationID").alias("do_location_id"), "passenger_count", "trip_distance", "payment_type",
            "fare_amount", "tip_amount", "total_amount"), table_path)
        quarantine(invalid, quarantine_path)
    counts = [spark.read.parquet(path).groupBy("source_file").agg(F.count(F.lit(1)).alias(name))
              for path, name in ((table_path, "valid_lines"), (quarantine_path, "invalid_lines"))]
    report = counts[0].join(counts[1], "source_file", "full").fillna(0)
    for row in report.orderBy("source_file").collect():
        log.info("%s: %d valid lines, %d invalid", row.source_file, row.valid_lines, row.invalid_lines)
    return report


def rows_by_source_file(table: DataFrame, pattern: str = "2023-11") -> DataFrame:
    """Loaded rows whose file name contains `pattern` (case-sensitive substring)."""
    return table.where(F.col("filename").contains(pattern)).agg(F.count(F.lit(1)).alias("rows"))
