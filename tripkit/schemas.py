"""Column lists and schemas of the trip data model.

Monthly files of the two services carry the same facts under different column
orders and time names, so every union in tripkit is by name, never by
position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns of a yellow monthly Parquet file, in file order.
YELLOW_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]

# Trip columns of a green monthly Parquet file, in file order.
GREEN_TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]

# Lineage columns that every monthly trip table carries.
FILE_COLUMNS = ["source_file", "fetched_at"]

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}
TRIP_COLUMNS = {"yellow": YELLOW_TRIP_COLUMNS, "green": GREEN_TRIP_COLUMNS}
TRIP_TABLES = {"yellow": "yellow_trips", "green": "green_trips"}
SERVICES = ("yellow", "green")


_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(10,0)": T.DecimalType(10, 0),
}


def ddl(text: str) -> T.StructType:
    """Schema from 'name TYPE, ...' text (no session needed at import time)."""
    fields = []
    for part in text.split(", "):
        name, type_name = part.strip().split(" ")
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


# Yellow CSV files: 18 columns in file order, typed as the monthly load declares them.
YELLOW_CSV_SCHEMA = ddl(
    "VendorID STRING, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID STRING, store_and_fwd_flag STRING, "
    "PULocationID STRING, DOLocationID STRING, payment_type INT, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE")

# Green CSV files: 20 columns in file order.
GREEN_CSV_SCHEMA = ddl(
    "VendorID STRING, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID STRING, PULocationID STRING, DOLocationID STRING, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, payment_type INT, trip_type INT, "
    "congestion_surcharge DOUBLE")

CSV_SCHEMAS = {"yellow": YELLOW_CSV_SCHEMA, "green": GREEN_CSV_SCHEMA}

# Yellow CSV typed for analysis: identifiers and codes as 64-bit integers.
YELLOW_CSV_ANALYTIC_SCHEMA = ddl(
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE")

# Green CSV typed for analysis in the same way.
GREEN_CSV_ANALYTIC_SCHEMA = T.StructType([
    T.StructField(f.name, f.dataType if isinstance(f.dataType, (T.DoubleType, T.TimestampNTZType))
                  or f.name == "store_and_fwd_flag" else T.LongType())
    for f in GREEN_CSV_SCHEMA.fields])

# Yellow month table loaded from Parquet with declared 64-bit codes.
YELLOW_MONTH_TABLE_SCHEMA = ddl(
    "VendorID BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, store_and_fwd_flag STRING, "
    "PULocationID BIGINT, DOLocationID BIGINT, payment_type BIGINT, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE, "
    "Airport_fee DOUBLE")

# Raw layer: both services conformed to one schema with normalized names.
RAW_TRIP_SCHEMA = ddl(
    "vendor_id INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count BIGINT, trip_distance DOUBLE, ratecode_id BIGINT, store_and_fwd_flag STRING, "
    "pu_location_id INT, do_location_id INT, payment_type BIGINT, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE, "
    "airport_fee DOUBLE, ehail_fee DOUBLE, trip_type BIGINT, taxi_type STRING, "
    "source_file STRING, extracted_at TIMESTAMP_NTZ")

# Source names that the raw layer renames; all others keep their names.
RAW_RENAMES = {
    "VendorID": "vendor_id", "RatecodeID": "ratecode_id", "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id", "Airport_fee": "airport_fee",
}

STAGED_TRIP_SCHEMA = ddl(
    "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, pickup_location_id INT, "
    "dropoff_location_id INT, fare_amount DOUBLE, taxi_type STRING, payment_type_name STRING, "
    "passenger_count INT, trip_distance DOUBLE, total_amount DOUBLE")
STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id",
              "dropoff_location_id", "fare_amount"]

DAILY_REPORT_SCHEMA = ddl(
    "trip_date DATE, taxi_type STRING, payment_type_name STRING, total_trips BIGINT, "
    "total_passengers BIGINT, avg_passengers_per_trip DOUBLE, total_distance DOUBLE, "
    "avg_distance_per_trip DOUBLE, total_fare_amount DOUBLE, avg_fare_per_trip DOUBLE, "
    "total_amount DOUBLE, avg_total_amount_per_trip DOUBLE")
DAILY_REPORT_KEY = ["trip_date", "taxi_type", "payment_type_name"]

ZONE_REVENUE_SCHEMA = ddl(
    "pickup_zone STRING, revenue_month DATE, service_type STRING, "
    "revenue_monthly_total_amount DOUBLE, total_monthly_trips BIGINT")
ZONE_REVENUE_KEY = ["pickup_zone", "revenue_month", "service_type"]

ZONE_SCHEMA = ddl("LocationID BIGINT, Borough STRING, Zone STRING, service_zone STRING")
PAYMENT_LOOKUP_SCHEMA = ddl("payment_type_id INT, payment_type_name STRING")

# JSON ride message: eight fields, times as text.
RIDE_FIELDS = ddl(
    "lpep_pickup_datetime STRING, lpep_dropoff_datetime STRING, pulocationid INT, "
    "dolocationid INT, passenger_count INT, trip_distance DOUBLE, tip_amount DOUBLE, "
    "total_amount DOUBLE")

# Trip object of the paged API, with the source field names (case matters).
API_SOURCE_FIELDS = [
    ("vendor_name", "vendor_name", "string"),
    ("Trip_Pickup_DateTime", "trip_pickup_date_time", "timestamp"),
    ("Trip_Dropoff_DateTime", "trip_dropoff_date_time", "timestamp"),
    ("Passenger_Count", "passenger_count", "bigint"),
    ("Trip_Distance", "trip_distance", "double"),
    ("Start_Lon", "start_lon", "double"),
    ("Start_Lat", "start_lat", "double"),
    ("End_Lon", "end_lon", "double"),
    ("End_Lat", "end_lat", "double"),
    ("Rate_Code", "rate_code", "string"),
    ("store_and_forward", "store_and_forward", "string"),
    ("Payment_Type", "payment_type", "string"),
    ("Fare_Amt", "fare_amt", "double"),
    ("surcharge", "surcharge", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("Tip_Amt", "tip_amt", "double"),
    ("Tolls_Amt", "tolls_amt", "double"),
    ("Total_Amt", "total_amt", "double"),
]
API_TRIP_COLUMNS = [target for _, target, _ in API_SOURCE_FIELDS]
