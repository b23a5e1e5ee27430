"""How many trips are under way at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.plans import layers
from tripkit.plans.layer_jobs import STAGE_END, STAGE_START, LayerRun, build_raw
from tripkit.sources.tables import read_table


def peak_under_way(trips: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Per date in [start_date, end_date) and service, the most trips under way at one moment.

    Trips are cut at midnight.  Starts and ends are counted per second before they are
    brought into order, so a date and service has 86,400 steps at most.
    """
    first, last = F.lit(start_date).cast("date"), F.date_sub(F.lit(end_date).cast("date"), 1)
    moving = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    until = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    span = (F.greatest(F.to_date("pickup_datetime"), first), F.least(until, last))
    parts = (moving.where(span[0] <= span[1])
             .select("taxi_type", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(*span)).alias("trip_date"))
             .select("taxi_type", "trip_date", F.greatest("pickup_datetime", F.col("trip_date").cast("timestamp_ntz")).alias("start"),
                     F.least("dropoff_datetime", F.date_add("trip_date", 1).cast("timestamp_ntz")).alias("end")))
    seconds = F.timestamp_diff("SECOND", F.col("start"), F.col("end"))
    steps = (parts.select("taxi_type", "trip_date", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), seconds.alias("seconds")),
        F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("seconds")))))
        .groupBy("taxi_type", "trip_date", "moment").agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds")))
    order = Window.partitionBy("taxi_type", "trip_date").orderBy("moment")
    return (steps.withColumn("trips", F.sum("change").over(order)).groupBy("trip_date", "taxi_type")
            .agg(F.max("trips").alias("peak_trips"), F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("peak_start"),
                 (F.sum("seconds") / 3600).alias("trip_hours")))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily peak of January-June 2024 over the staged trips of both services."""
    raw = build_raw(spark, tables_dir, LayerRun(spark, "peak_trips_under_way"))
    staged = layers.stage_trips(raw, read_table(spark, tables_dir, "payment_types"), STAGE_START, STAGE_END)
    return peak_under_way(staged, "2024-01-01", "2024-07-01")
