"""The staged trips as a stored view: the staging query kept by name, no data.

The view is SQL text over catalog tables, so every read re-plans it against
the raw table's current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGED_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
WITH kept AS (
    SELECT coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
           coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
           pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id,
           fare_amount, taxi_type, payment_type, passenger_count, trip_distance, total_amount,
           extracted_at
    FROM {raw}
), filtered AS (
    SELECT * FROM kept
    WHERE pickup_datetime >= TIMESTAMP_NTZ'{start}' AND pickup_datetime < TIMESTAMP_NTZ'{end}'
      AND dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND payment_type IS NOT NULL
), newest AS (
    SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           fare_amount,
           min(struct(timestampdiff(MICROSECOND, extracted_at,
                                    TIMESTAMP_NTZ'1970-01-01 00:00:00') AS newest_first,
                      taxi_type, payment_type, passenger_count, trip_distance,
                      total_amount)) AS best
    FROM filtered
    GROUP BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
             fare_amount
)
SELECT n.pickup_datetime, n.dropoff_datetime, n.pickup_location_id, n.dropoff_location_id,
       n.fare_amount, n.best.taxi_type AS taxi_type, p.payment_type_name,
       CAST(n.best.passenger_count AS INT) AS passenger_count,
       n.best.trip_distance AS trip_distance, n.best.total_amount AS total_amount
FROM newest n JOIN {payments} p ON n.best.payment_type = p.payment_type_id
"""


def define_staged_view(spark: SparkSession, view: str, raw_table: str, payment_table: str,
                       start: str = "2024-01-01 00:00:00",
                       end: str = "2024-07-01 00:00:00") -> DataFrame:
    """Create (or replace) the stored staging view and return a reader of it."""
    spark.sql(STAGED_VIEW_SQL.format(view=view, raw=raw_table, payments=payment_table,
                                     start=start, end=end))
    return spark.table(view)
