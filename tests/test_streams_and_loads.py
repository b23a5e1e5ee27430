import datetime as dt
import json

from pyspark.sql import functions as F

from tripkit.operators.tables import read_parquet_table
from tripkit.plans import csv_loads
from tripkit.session import new_run_dir
from tripkit.sources.tables import read_table


def _topic_part(spark, sf_dir, lo, hi):
    return read_table(spark, sf_dir, "ride_messages").where(
        (F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi))


def test_backfill_equals_month_by_month_and_reruns_add_nothing(spark, sf001):
    run = new_run_dir(spark, "test_backfill")
    lines = read_table(spark, sf001, "trip_csv_lines")
    schema = csv_loads.loaded_schema("yellow")
    csv_loads.backfill_months(spark, lines, f"{run}/once", f"{run}/q1")
    csv_loads.backfill_months(spark, lines, f"{run}/once", f"{run}/q1")
    for month in ["2023-07", "2023-08", "2023-09", "2023-10", "2023-11", "2023-12"]:
        csv_loads.load_month_idempotent(spark, lines, f"{run}/monthly", f"{run}/stage",
                                        f"{run}/q2", "yellow", month)
    once = read_parquet_table(spark, f"{run}/once", schema)
    monthly = read_parquet_table(spark, f"{run}/monthly", schema)
    assert once.count() == monthly.count()
    assert once.exceptAll(monthly).count() == 0 and monthly.exceptAll(once).count() == 0
