"""Monthly files written out by the tests and read back."""

import csv
import gzip
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripkit.operators.tables import read_parquet_table
from tripkit.plans import csv_loads, loads
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_table
from tripkit.sources.trip_files import files_by_schema, numbered_lines


def test_lines_keep_their_numbers_across_the_parts_of_a_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {name: [f"{name} {i} " + "é" * (i % 90) if i % 7 else "" for i in range(n)]
             for name, n in (("yellow_a.csv", 9_000), ("yellow_b.csv", 1), ("green_c.csv", 3_000), ("yellow_d.csv", 0))}
    for name, lines in texts.items():
        opened = gzip.open if name.startswith("green") else open
        with opened(f"{folder}/{name}" + (".gz" if name.startswith("green") else ""), "wt", encoding="utf-8") as file:
            file.writelines(line + "\n" for line in lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = numbered_lines(spark, folder, f"{new_run_dir(spark, 'test_lines')}/lines").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got) == sorted((n, i, line) for n, lines in texts.items() for i, line in enumerate(lines, 1))


def test_csv_files_load_like_their_landed_lines(spark, sf0001):
    """Yellow files are plain here and green ones compressed."""
    lines = read_table(spark, sf0001, "trip_csv_lines")
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "test_csv_files")
    texts = {}
    for row in sorted(lines.collect(), key=lambda r: (r.source_file, r.line_no)):
        texts.setdefault(row.source_file, []).append(row.line)
    for name, content in texts.items():
        data = "".join(line + "\n" for line in content).encode()
        with open(f"{folder}/{name}" + (".gz" if "green" in name else ""), "wb") as file:
            file.write(gzip.compress(data) if "green" in name else data)
    report = csv_loads.load_csv_files(spark, folder, f"{run}/trips", f"{run}/quarantine", f"{run}/lines")
    assert {r.source_file: r.valid_lines + r.invalid_lines for r in report.collect()} == {n: len(c) - 1 for n, c in texts.items()}
    trips = {(r.source_file, r.line_number): r for r in spark.read.parquet(f"{run}/trips").collect()}
    aside = {(r.source_file, r.line_no): r.line for r in spark.read.parquet(f"{run}/quarantine").collect()}
    assert not trips.keys() & aside.keys() and aside
    for name, content in texts.items():
        names = next(csv.reader([content[0]]))
        for number, line in enumerate(content[1:], 2):
            if (name, number) in aside:
                assert aside[name, number] == line
                continue
            fields, trip = dict(zip(names, next(csv.reader([line])), strict=True)), trips[name, number]
            assert [trip.vendor_id, trip.pu_location_id] == [int(float(fields[c])) if fields[c] else None for c in ("VendorID", "PULocationID")]
            assert trip.total_amount == float(fields["total_amount"])
            assert str(trip.pickup_datetime) == fields["tpep_pickup_datetime" if trip.taxi_type == "yellow" else "lpep_pickup_datetime"]


def test_month_files_with_other_types_names_and_order_load_as_one_table(spark):
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "test_month_files")
    os.makedirs(folder, exist_ok=True)
    shapes = {"yellow_tripdata_2024-01": {"VendorID": pa.array([1, None], pa.int32()), "Airport_fee": pa.array([1.5, 0.0])},
              "yellow_tripdata_2024-02": {"airport_FEE": pa.array([2, 3], pa.int64()), "vendorid": pa.array([2.0, None])},
              "green_tripdata_2024-01": {"VendorID": pa.array([6], pa.int64()), "trip_distance": pa.array(["1.5"])},
              "yellow_tripdata_2024-04": {"VendorID": pa.array([9, 9], pa.int32()), "Airport_fee": pa.array([None, 4.0])}}
    for name, columns in shapes.items():
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    assert sorted(map(len, files_by_schema(spark, folder))) == [1, 1, 2]
    missing = loads.load_month_files(spark, folder, f"{run}/trips", "2024-01-01", "2024-02-29")
    assert missing == ["green_tripdata_2024-02.parquet"]
    trips = spark.read.parquet(f"{run}/trips")
    got = [tuple(r) for r in trips.select("taxi_type", F.substring("source_file", -10, 2), "vendor_id", "airport_fee", "trip_distance").collect()]
    assert sorted(got, key=str) == sorted([
        ("yellow", "01", 1, 1.5, None), ("yellow", "01", None, 0.0, None), ("yellow", "02", 2, 2.0, None), ("yellow", "02", None, 3.0, None),
        ("green", "01", 6, None, 1.5), ("yellow", "04", 9, None, None), ("yellow", "04", 9, 4.0, None)], key=str)


def test_load_reports_count_their_own_run(spark, sf0001):
    run, lines = new_run_dir(spark, "test_reports"), read_table(spark, sf0001, "trip_csv_lines")
    first = csv_loads.backfill_months(spark, lines, f"{run}/trips", f"{run}/q")
    assert sum(first.values()) == read_parquet_table(spark, f"{run}/trips", csv_loads.loaded_schema("yellow")).count() > 0
    assert csv_loads.backfill_months(spark, lines, f"{run}/trips", f"{run}/q") == {}
    assert csv_loads.load_month_idempotent(spark, lines, f"{run}/trips", f"{run}/stage", f"{run}/q") == 0
