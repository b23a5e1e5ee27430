import csv
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.functions.text import fingerprint, plain_number_text
from tripkit.functions.time import duration_hours, month_manifest, months_touched
from tripkit.operators.dedup import keep_first_per_key
from tripkit.operators.quality import Check, run_checks
from tripkit.operators.ranking import top_k_with_ties
from tripkit.operators.tables import (IntervalTable, insert_new_keys, merge_upsert,
                                      read_parquet_table)
from tripkit.session import new_run_dir
from tripkit.sources import csv_text
from tripkit.sources.tables import read_table


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_plain_number_text(spark):
    df = spark.createDataFrame([(10.0,), (0.1,), (1e7,), (123.456,), (None,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert got == ["10", "0.1", "10000000", "123.456", None, "-2.5"]


def test_fingerprint_collides_without_separator(spark):
    df = spark.createDataFrame([(None, 1, 23, 10.0), (None, 12, 3, 10.0)], "v int, a int, b int, f double")
    plain = [r[0] for r in df.select(fingerprint(df, ["v", "a", "b", "f"])).collect()]
    import hashlib
    assert plain[0] == plain[1] == hashlib.md5(b"12310").hexdigest()
    separated = [r[0] for r in df.select(fingerprint(df, ["v", "a", "b", "f"], "|")).collect()]
    assert separated[0] != separated[1]


def test_duration_over_clock_change_is_wall_clock(spark):
    df = spark.createDataFrame([(ts("2025-11-02 00:30:00"), ts("2025-11-02 02:30:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(duration_hours("a", "b")).first()[0] == 2.0


def test_months_touched_takes_every_calendar_month(spark):
    assert months_touched("2024-01-15", "2024-02-10") == ["2024-01", "2024-02"]
    rows = month_manifest(spark, ["green"], "2024-01-15", "2024-02-10").collect()
    assert [r.file_name for r in rows] == ["green_tripdata_2024-01.parquet",
                                           "green_tripdata_2024-02.parquet"]


def test_keep_first_per_key_matches_brute_force_under_skew(spark):
    # One hot key holds most rows; ties are broken on the remaining columns.
    rows = [("hot", i % 7, (i * 13) % 5) for i in range(3000)] + \
           [(f"k{i}", i % 3, i % 2) for i in range(200)] + [("nullish", None, 1), ("nullish", 0, 1)]
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(8)
    ordered = keep_first_per_key(df, ["k"], [-F.col("a"), F.col("b")], ["a", "b"])
    got = {r.k: (r.a, r.b) for r in ordered.collect()}
    expected = {}
    for k, a, b in rows:
        key = (-(a) if a is not None else None, b)
        best = expected.get(k)
        rank = (key[0] is not None, key[0] if key[0] is not None else 0, b)
        if best is None or rank < best[0]:
            expected[k] = (rank, (a, b))
    assert got == {k: v[1] for k, v in expected.items()}


def test_top_k_with_ties_keeps_all_leaders_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 3.0), ("d", None)], "z string, v double")
    got = sorted((r.z, r.rank) for r in top_k_with_ties(df, F.col("v"), 1).collect())
    assert got == [("a", 1), ("b", 1)]
    got2 = sorted((r.z, r.rank) for r in top_k_with_ties(df, F.col("v"), 2).collect())
    assert got2 == [("a", 1), ("b", 1)]
    got3 = sorted((r.z, r.rank) for r in top_k_with_ties(df, F.col("v"), 3).collect())
    assert got3 == [("a", 1), ("b", 1), ("c", 3)]


def test_checks_count_planted_violations(spark):
    df = spark.createDataFrame([(None, -1.0, 1), (2, 0.0, 1), (3, 5.0, 2)], "a int, d double, k int")
    checks = [Check("a", "not_null"), Check("d", "non_negative"), Check("d", "positive"),
              Check("a", "accepted_values", values=(2,)), Check(["k"], "unique")]
    got = {(r.column_name, r.check_name): (r.violations, r.passed)
           for r in run_checks(df, "t", checks).collect()}
    assert got == {("a", "not_null"): (1, False), ("d", "non_negative"): (1, False),
                   ("d", "positive"): (2, False), ("a", "accepted_values"): (1, False),
                   ("k", "unique"): (1, False)}
    assert df.count() == 3


def _interval_table(spark, grain):
    run = new_run_dir(spark, "test_interval")
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("v", T.IntegerType()),
                           T.StructField("p", T.DateType())])
    return IntervalTable(spark, f"t_{uuid.uuid4().hex[:8]}", f"{run}/t", schema, "t", "p", grain), run


def _rows(spark, table, items):
    df = spark.createDataFrame([(ts(a), v) for a, v in items], "t timestamp_ntz, v int")
    return df.withColumn("p", table.period_of("t"))


def test_interval_replace_empties_days_and_keeps_boundary_rows(spark):
    for grain in ("day", "month"):
        table, run = _interval_table(spark, grain)
        first = _rows(spark, table, [("2024-01-01 08:00:00", 1), ("2024-01-02 08:00:00", 2),
                                     ("2024-01-02 18:00:00", 3), ("2024-01-03 08:00:00", 4)])
        table.replace_interval(first, ts("2024-01-01 00:00:00"), ts("2024-01-04 00:00:00"))
        # Recompute noon of the 2nd to the end of the 3rd: the 3rd is now empty.
        second = _rows(spark, table, [("2024-01-02 20:00:00", 30)])
        table.replace_interval(second, ts("2024-01-02 12:00:00"), ts("2024-01-04 00:00:00"))
        got = sorted(r.v for r in table.read().collect())
        assert got == [1, 2, 30], grain


def test_interval_replace_that_fails_leaves_the_table_as_it_was(spark):
    table, run = _interval_table(spark, "month")
    span = ts("2024-01-01 00:00:00"), ts("2024-01-11 00:00:00")
    rows = _rows(spark, table, [("2024-01-02 08:00:00", 1), ("2024-01-20 08:00:00", 2)])
    table.replace_interval(rows, span[0], ts("2024-02-01 00:00:00"))
    broken = rows.withColumn("v", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace_interval(broken, *span)
    assert sorted(r.v for r in table.read().collect()) == [1, 2]


def test_insert_new_keys_is_idempotent_and_keeps_in_source_repeats(spark):
    run = new_run_dir(spark, "test_insert_new")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    src = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], schema)
    insert_new_keys(spark, src, f"{run}/t", schema, "k")
    insert_new_keys(spark, src, f"{run}/t", schema, "k")
    assert sorted(read_parquet_table(spark, f"{run}/t", schema).collect()) == \
        sorted(src.collect())


def test_merge_upsert_matches_null_keys_and_is_idempotent(spark):
    run = new_run_dir(spark, "test_upsert")
    schema = T.StructType([T.StructField("z", T.StringType()), T.StructField("m", T.DateType()),
                           T.StructField("v", T.DoubleType())])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    target = spark.createDataFrame([(None, d1, 1.0), ("a", d1, 2.0), ("a", d2, 3.0)], schema)
    target.write.partitionBy("m").parquet(f"{run}/t")
    source = spark.createDataFrame([(None, d1, 10.0), ("b", d1, 20.0)], schema)
    for _ in range(2):
        merge_upsert(spark, source, f"{run}/t", schema, ["z", "m"], ["m"])
    got = sorted(read_parquet_table(spark, f"{run}/t", schema).collect(), key=str)
    assert sorted(((r.z, r.m, r.v) for r in got), key=str) == sorted(
        [(None, d1, 10.0), ("a", d1, 2.0), ("b", d1, 20.0), ("a", d2, 3.0)], key=str)


def _python_fields(line):
    return next(csv.reader([line]))


def test_csv_parse_matches_python_csv_reader(spark, sf001):
    from tripkit.schemas import YELLOW_CSV_SCHEMA
    lines = read_table(spark, sf001, "trip_csv_lines").where(F.col("source_file").startswith("yellow"))
    valid, invalid = csv_text.parse_lines(lines, YELLOW_CSV_SCHEMA)
    got_valid = {(r.source_file, r.line_no) for r in valid.select("source_file", "line_no").collect()}
    got_invalid = {(r.source_file, r.line_no) for r in invalid.collect()}
    expected_valid = set()
    for r in lines.where("line_no <> 1").collect():
        fields = _python_fields(r.line)
        ok = len(fields) == 18 and all(_fits(v, f.dataType) for v, f in zip(fields, YELLOW_CSV_SCHEMA.fields))
        if ok:
            expected_valid.add((r.source_file, r.line_no))
    assert got_valid == expected_valid
    assert not got_valid & got_invalid
    assert len(got_valid) + len(got_invalid) == lines.where("line_no <> 1").count()


def _fits(text, data_type):
    import re
    if text == "":
        return True
    if isinstance(data_type, T.StringType):
        return True
    if isinstance(data_type, T.IntegerType):
        return re.fullmatch(r"[+-]?\d+(\.0*)?", text) is not None
    if isinstance(data_type, T.DoubleType):
        return re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) is not None
    if isinstance(data_type, T.TimestampNTZType):
        try:
            return re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text) is not None and \
                bool(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False
    return False
