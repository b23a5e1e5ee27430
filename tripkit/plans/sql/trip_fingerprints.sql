-- Numbers render as shortest plain decimals: whole doubles without '.0'.
WITH y AS (SELECT * FROM ({{yellow_latest}})),
t AS (
    SELECT *,
        CASE WHEN fare_amount = trunc(fare_amount) THEN CAST(CAST(fare_amount AS BIGINT) AS VARCHAR)
             ELSE CAST(fare_amount AS VARCHAR) END AS fare_text,
        CASE WHEN trip_distance = trunc(trip_distance) THEN CAST(CAST(trip_distance AS BIGINT) AS VARCHAR)
             ELSE CAST(trip_distance AS VARCHAR) END AS distance_text
    FROM y
)
SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '')
           || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
           || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')
           || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '')
           || coalesce(fare_text, '') || coalesce(distance_text, '')) AS unique_row_id,
       VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       fare_amount, trip_distance
FROM t
