-- Raw trips of January-June 2024 with the fields staging looks at, and whether they belong to a later download of February.
SELECT date_trunc('second', tpep_pickup_datetime) AS pickup_datetime, date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount, 'yellow' AS taxi_type, payment_type,
       passenger_count, trip_distance, total_amount, fetched_at AS extracted_at, source_file,
       source_file = 'yellow_tripdata_2024-02.parquet' AND fetched_at > min(fetched_at) OVER (PARTITION BY source_file) AS is_later
FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2024-0_.parquet'
UNION ALL
SELECT date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime), PULocationID, DOLocationID, fare_amount,
       'green', payment_type, passenger_count, trip_distance, total_amount, fetched_at, source_file, false
FROM green_trips WHERE source_file LIKE 'green_tripdata_2024-0_.parquet'
