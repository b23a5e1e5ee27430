"""Ad-hoc analytic questions over the landed trip tables.

Dates, thresholds and zone names are parameters with the defaults of the
standard questions.  Every answer is a small DataFrame; all filters are plain
column predicates so they reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.text import fingerprint, format_timestamp_columns
from tripkit.functions.time import duration_hours, ntz_literal
from tripkit.operators.lookup import with_zone_name, zone_ids_named_like
from tripkit.operators.ranking import top_k_with_ties, top_rows
from tripkit.schemas import GREEN_TRIP_COLUMNS, YELLOW_TRIP_COLUMNS
from tripkit.sources.tables import file_rows, latest_downloads, read_table


def _green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "green_trips")


def _yellow_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_downloads(read_table(spark, tables_dir, "yellow_trips"))


def _yellow_file(spark: SparkSession, tables_dir: str, file_name: str) -> DataFrame:
    return file_rows(read_table(spark, tables_dir, "yellow_trips"), [file_name])


def _pickup_between(col: str, lo: str, hi: str):
    return (F.col(col) >= ntz_literal(lo)) & (F.col(col) < ntz_literal(hi))


def short_trip_count(spark: SparkSession, tables_dir: str, lo: str = "2024-03-01",
                     hi: str = "2024-04-01", max_miles: float = 1.0) -> DataFrame:
    """Green trips picked up in [lo, hi) covering at most `max_miles`."""
    trips = _green(spark, tables_dir)
    return (trips.where(_pickup_between("lpep_pickup_datetime", lo, hi)
                        & (F.col("trip_distance") <= max_miles))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip_pickup(spark: SparkSession, tables_dir: str, cap: float = 100.0) -> DataFrame:
    """Pickup time of the longest green trip below `cap` miles; one row overall."""
    trips = _green(spark, tables_dir).where(F.col("trip_distance") < cap)
    return top_rows(trips, [F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc()],
                    1).select("lpep_pickup_datetime")


def _green_zone_revenue(spark: SparkSession, tables_dir: str, lo: str, hi: str) -> DataFrame:
    trips = _green(spark, tables_dir).where(_pickup_between("lpep_pickup_datetime", lo, hi))
    zones = read_table(spark, tables_dir, "taxi_zones")
    named = with_zone_name(trips.select("PULocationID", "total_amount"), zones,
                           "PULocationID", "zone")
    return named.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))


def top_revenue_zone(spark: SparkSession, tables_dir: str, lo: str = "2024-03-18",
                     hi: str = "2024-04-19") -> DataFrame:
    """Pickup zone name with the largest green total amount in [lo, hi).

    Sums are compared at cent precision; ties go to the smallest name, null
    last; a null sum never wins.
    """
    sums = _green_zone_revenue(spark, tables_dir, lo, hi).where(F.col("total_amount").isNotNull())
    return top_rows(sums, [F.round("total_amount", 2).desc(), F.col("zone").asc_nulls_last()], 1)


def top_revenue_zones_with_ties(spark: SparkSession, tables_dir: str, k: int = 1,
                                lo: str = "2024-03-18", hi: str = "2024-04-19") -> DataFrame:
    """Every pickup zone name whose rank by green total amount is at most `k`."""
    sums = _green_zone_revenue(spark, tables_dir, lo, hi)
    ranked = top_k_with_ties(sums, F.round("total_amount", 2), k)
    return ranked.select("zone", "total_amount", F.col("rank").cast("int").alias("rank"))


def largest_tip_dropoff(spark: SparkSession, tables_dir: str, pickup_location_id: int = 161,
                        lo: str = "2024-03-01", hi: str = "2024-04-01") -> DataFrame:
    """Drop-off zone of the largest green tip from the zone named like `pickup_location_id`."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    trips = _green(spark, tables_dir).where(
        _pickup_between("lpep_pickup_datetime", lo, hi) & F.col("tip_amount").isNotNull())
    named_ids = zone_ids_named_like(zones, pickup_location_id)
    from_zone = trips.join(named_ids, trips["PULocationID"] == named_ids["_named_id"], "left_semi")
    with_drop = with_zone_name(from_zone, zones, "DOLocationID", "dropoff_zone")
    return top_rows(with_drop, [F.col("tip_amount").desc(), F.col("lpep_pickup_datetime").asc(),
                                F.col("dropoff_zone").asc_nulls_last()], 1) \
        .select("dropoff_zone", "tip_amount")


def zero_fare_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips (latest downloads) whose fare is exactly zero."""
    return (_yellow_latest(spark, tables_dir).where(F.col("fare_amount") == 0)
            .agg(F.count(F.lit(1)).alias("trips")))


def vendors_in_range(trips: DataFrame, lo: str = "2024-03-01", hi: str = "2024-03-15") -> DataFrame:
    """Distinct vendors among trips dropped off in the closed range [lo, hi].

    Date bounds are midnights, so the range ends at the first instant of `hi`.
    When the table has a `dropoff_date` partition column the same range is
    stated on it, so only partitions in the range are read.
    """
    cond = F.col("tpep_dropoff_datetime").between(ntz_literal(lo), ntz_literal(hi))
    if "dropoff_date" in trips.columns:
        cond = cond & F.col("dropoff_date").between(F.lit(lo[:10]).cast("date"),
                                                     F.lit(hi[:10]).cast("date"))
    return trips.where(cond).agg(F.count_distinct("VendorID").alias("distinct_vendors"))


def trips_on_day(spark: SparkSession, tables_dir: str,
                 file_name: str = "yellow_tripdata_2024-06.parquet",
                 day: str = "2024-06-15") -> DataFrame:
    """Trips of one yellow file picked up on `day`."""
    nxt = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    return (_yellow_file(spark, tables_dir, file_name)
            .where(_pickup_between("tpep_pickup_datetime", day, nxt))
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip_hours(spark: SparkSession, tables_dir: str,
                       file_name: str = "yellow_tripdata_2024-06.parquet") -> DataFrame:
    """Largest drop-off minus pickup, in hours, over one yellow file; no outlier filter."""
    hours = duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return _yellow_file(spark, tables_dir, file_name).agg(F.max(hours).alias("trip_length"))


def least_frequent_zones(spark: SparkSession, tables_dir: str, k: int = 10,
                         file_name: str = "yellow_tripdata_2024-06.parquet") -> DataFrame:
    """The `k` pickup zone names with the fewest trips in one yellow file."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    trips = _yellow_file(spark, tables_dir, file_name).select("PULocationID")
    counts = with_zone_name(trips, zones, "PULocationID", "zone").groupBy("zone") \
        .agg(F.count(F.lit(1)).alias("trip_count"))
    return top_rows(counts, [F.col("trip_count").asc(), F.col("zone").asc_nulls_last()], k)


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per (pickup zone name, drop-off zone name), latest yellow downloads."""
    zones = read_table(spark, tables_dir, "taxi_zones")
    trips = _yellow_latest(spark, tables_dir).select("PULocationID", "DOLocationID", "total_amount")
    named = with_zone_name(with_zone_name(trips, zones, "PULocationID", "pickup_zone"),
                           zones, "DOLocationID", "dropoff_zone")
    return named.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


FINGERPRINT_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                       "PULocationID", "DOLocationID", "fare_amount", "trip_distance"]


def trip_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every yellow row (latest downloads): MD5 over seven fields as text."""
    trips = _yellow_latest(spark, tables_dir).select(*FINGERPRINT_COLUMNS)
    return trips.select(fingerprint(trips, FINGERPRINT_COLUMNS).alias("unique_row_id"),
                        *FINGERPRINT_COLUMNS)


UNIFIED_COLUMNS = [
    ("vendor_id", "VendorID", "int"), ("pickup_datetime", None, "timestamp_ntz"),
    ("dropoff_datetime", None, "timestamp_ntz"), ("pu_location_id", "PULocationID", "int"),
    ("do_location_id", "DOLocationID", "int"), ("passenger_count", "passenger_count", "bigint"),
    ("trip_distance", "trip_distance", "double"), ("payment_type", "payment_type", "bigint"),
    ("fare_amount", "fare_amount", "double"), ("tip_amount", "tip_amount", "double"),
    ("total_amount", "total_amount", "double"), ("source_file", "source_file", "string"),
]


def unify_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services as one canonical trip frame, matched by column name."""
    def canonical(df: DataFrame, service: str, prefix: str) -> DataFrame:
        cols = [F.lit(service).alias("taxi_type")]
        for name, src, typ in UNIFIED_COLUMNS:
            src = src or f"{prefix}_{name}"
            cols.append(F.col(src).cast(typ).alias(name))
        return df.select(*cols)
    return canonical(yellow, "yellow", "tpep").unionByName(canonical(green, "green", "lpep"))


def unify_trip_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips (latest downloads) in one canonical frame."""
    yellow = latest_downloads(read_table(spark, tables_dir, "yellow_trips"))
    green = latest_downloads(read_table(spark, tables_dir, "green_trips"))
    return unify_services(yellow, green)


def format_trip_timestamps(spark: SparkSession, tables_dir: str,
                           file_name: str = "yellow_tripdata_2024-01.parquet") -> DataFrame:
    """One yellow file with every timestamp column rendered as text to the second."""
    return format_timestamp_columns(_yellow_file(spark, tables_dir, file_name))


def mart_rows(mart: DataFrame) -> DataFrame:
    """Number of rows in the revenue mart."""
    return mart.agg(F.count(F.lit(1)).alias("mart_rows"))


def zone_revenue_ranking(mart: DataFrame, service_type: str = "Green", lo: str = "2024-01-01",
                         hi: str = "2024-12-31") -> DataFrame:
    """Pickup zones by one service's revenue over months in [lo, hi]; no limit.

    Revenue is compared in whole cents, so zones with equal revenue are in name order.
    """
    rows = mart.where((F.col("service_type") == service_type)
                      & F.col("revenue_month").between(F.lit(lo).cast("date"),
                                                       F.lit(hi).cast("date")))
    return (rows.groupBy("pickup_zone")
            .agg(F.sum("revenue_monthly_total_amount").alias("revenue"))
            .orderBy(F.round("revenue", 2).desc(), F.col("pickup_zone").asc_nulls_last()))


def monthly_trip_total(mart: DataFrame, service_type: str = "Green",
                       revenue_month: str = "2024-03-01") -> DataFrame:
    """Total trips of one service in one month; null when no mart row matches."""
    rows = mart.where((F.col("service_type") == service_type)
                      & (F.col("revenue_month") == F.lit(revenue_month).cast("date")))
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))
