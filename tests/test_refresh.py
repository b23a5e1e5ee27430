"""What a change in the raw table touches further on."""

import datetime as dt

from pyspark.sql import functions as F

from tripkit.operators.tables import append_rows
from tripkit.plans import layers, refresh
from tripkit.plans.layer_jobs import RAW_END, RAW_START, STAGE_END, STAGE_START, LayerRun
from tripkit.schemas import RAW_TRIP_SCHEMA


def _files(table):
    return {r.name for r in table.read().select(F.input_file_name().alias("name")).distinct().collect()}


def test_appended_rows_renew_only_the_days_they_change(spark, sf0001):
    run = LayerRun(spark, "test_refresh")
    tables = refresh.Layers(spark, sf0001, run)
    rows, _ = layers.raw_rows(spark, sf0001, RAW_START, RAW_END)
    append_rows(rows, run.raw_path, layers.RAW_PARTITIONS)
    tables.staged.replace_periods(tables.stage(layers.read_raw(spark, run.raw_path)), [])
    tables.report.replace_periods(tables.summarize(tables.staged.read()), [])
    before = _files(tables.staged) | _files(tables.report)
    # A made-up reissue: one trip of a day costs more, one of another day comes again unchanged.
    known = rows.where("tpep_pickup_datetime IS NOT NULL AND payment_type = 1 AND total_amount > 0")
    days = {d: known.where(F.to_date("tpep_pickup_datetime") == F.lit(d).cast("date")).orderBy("tpep_pickup_datetime", "fare_amount").limit(1)
            for d in ("2024-03-05", "2024-03-07")}
    later = F.col("extracted_at") + F.expr("INTERVAL 100 DAYS")
    again = days["2024-03-05"].withColumn("total_amount", F.col("total_amount") + 7).unionByName(days["2024-03-07"]).withColumn("extracted_at", later)
    again = spark.createDataFrame(again.collect(), rows.schema)
    append_rows(again, run.raw_path, layers.RAW_PARTITIONS)
    changes = refresh.refresh_after_append(tables, again).collect()
    assert [(r.trip_date, r.taxi_type, r.new_total_trips - r.old_total_trips) for r in changes] == [(dt.date(2024, 3, 5), "yellow", 0)]
    assert round(changes[0].new_total_amount - changes[0].old_total_amount, 6) == 7
    replaced = before - (_files(tables.staged) | _files(tables.report))
    assert len(replaced) == 2 and all("2024-03-05" in name for name in replaced)
    rebuilt = tables.stage(layers.read_raw(spark, run.raw_path))
    assert refresh.staged_differences(tables.staged.read(), rebuilt).isEmpty()


def test_ingest_reports_what_this_run_appended(spark, sf0001):
    path = LayerRun(spark, "test_ingest").raw_path
    reports = [layers.ingest_raw_trips(spark, sf0001, path) for _ in range(2)]
    assert reports[0] == reports[1] and reports[0]["missing_files"] == ["green_tripdata_2024-05.parquet"]
    assert 2 * sum(reports[0]["rows_per_file"].values()) == layers.read_raw(spark, path).count()


def test_a_pickup_month_is_read_from_its_own_files(spark):
    # Made-up rows: a null pickup, an odd year, both services and a row that comes twice.
    pickups = [("yellow", "2024-01-31 23:59:59"), ("yellow", "2024-02-01 00:00:00"), ("yellow", "2024-02-01 00:00:00"),
               ("green", "2024-02-29 12:00:00"), ("yellow", "2098-02-01 00:00:00"), ("yellow", None)]
    rows = spark.createDataFrame([(service, at, "a file") for service, at in pickups], "taxi_type string, at string, source_file string")
    at = F.col("at").cast("timestamp_ntz")
    made = {"taxi_type": F.col("taxi_type"), "source_file": F.col("source_file"),
            "tpep_pickup_datetime": F.when(F.col("taxi_type") == "yellow", at), "lpep_pickup_datetime": F.when(F.col("taxi_type") == "green", at)}
    raw = rows.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields])
    path = LayerRun(spark, "test_pickup_month").raw_path
    layers.append_by_pickup_month(raw.limit(0), path, STAGE_START, STAGE_END)
    assert layers.read_raw(spark, path, dt.date(2024, 2, 1)).isEmpty()
    layers.append_by_pickup_month(raw, path, STAGE_START, STAGE_END)
    assert layers.read_raw(spark, path).exceptAll(raw).isEmpty() and layers.read_raw(spark, path).count() == len(pickups)
    february = layers.read_raw(spark, path, dt.date(2024, 2, 1))
    assert february.count() == 3 and february.columns == RAW_TRIP_SCHEMA.fieldNames()
    scan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in scan


def test_days_are_checked_by_themselves(spark, sf0001, caplog):
    tables = refresh.Layers(spark, sf0001, LayerRun(spark, "test_check_days"))
    # Made-up staged trips: one repeated on the second day, one without a total on the third.
    trips = [(day, total) for day, total in ((1, 5.0), (2, 5.0), (2, 5.0), (3, None))]
    rows = spark.createDataFrame(trips, "day int, total_amount double").select(
        F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(8), F.lit(0), F.lit(0)).alias("pickup_datetime"), "total_amount")
    known = {"dropoff_datetime": F.col("pickup_datetime"), "fare_amount": F.lit(4), "taxi_type": F.lit("yellow"), "payment_type_name": F.lit("cash"),
             "pickup_period": F.to_date("pickup_datetime"), **{c: F.col(c) for c in rows.columns}}
    tables.staged.replace_periods(rows.select(*[known.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in tables.staged.schema.fields]), [])

    def failed(days):
        caplog.clear()
        tables.check(days)
        return sorted(r.args[1:] for r in caplog.records if r.msg.startswith("check failed"))

    each = [failed([dt.date(2024, 1, day)]) for day in (1, 2, 3)]
    assert each == [[], [("unique", 1)], [("not_null", 1)]]
    assert failed(None) == sorted(each[1] + each[2])


def test_rows_written_aside_show_only_where_they_are_published(spark, sf0001):
    table = refresh.Layers(spark, sf0001, LayerRun(spark, "test_aside")).report

    def rows(trips):
        # Made-up report rows, one per (day, total_trips).
        days = spark.createDataFrame([(dt.date(2024, 1, day), n) for day, n in trips], "trip_date date, total_trips long")
        return days.select(*[F.col("trip_date" if f.name == "trip_period" else f.name) if f.name in ("trip_date", "trip_period", "total_trips")
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields]).toDF(*table.schema.fieldNames())

    def shown():
        return sorted((r.trip_date.day, r.total_trips) for r in table.read().collect())

    table.replace_periods(rows([(1, 10), (2, 20), (3, 30)]), [])
    folder = table.write_aside(rows([(1, 11), (1, 12), (2, 21), (5, 51)]))
    assert shown() == [(1, 10), (2, 20), (3, 30)]
    assert table.read_aside(folder).count() == 4
    table.publish(folder, [dt.date(2024, 1, day) for day in (1, 3, 4, 5)])
    assert shown() == [(1, 11), (1, 12), (2, 20), (5, 51)]
    table.replace_periods(rows([]), [dt.date(2024, 1, 1)])
    assert shown() == [(2, 20), (5, 51)]
