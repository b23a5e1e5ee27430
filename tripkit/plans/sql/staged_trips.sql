-- Staged trips of January-June 2024: unified times, required fields present,
-- newest extraction per trip key, payment code named (unknown codes dropped).
WITH raw AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
           date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
           fare_amount, 'yellow' AS taxi_type, payment_type, passenger_count,
           trip_distance, total_amount, fetched_at AS extracted_at
    FROM yellow_trips
    WHERE source_file IN ('yellow_tripdata_2024-01.parquet', 'yellow_tripdata_2024-02.parquet',
                          'yellow_tripdata_2024-03.parquet', 'yellow_tripdata_2024-04.parquet',
                          'yellow_tripdata_2024-05.parquet', 'yellow_tripdata_2024-06.parquet')
    UNION ALL
    SELECT date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime),
           PULocationID, DOLocationID, fare_amount, 'green', payment_type, passenger_count,
           trip_distance, total_amount, fetched_at
    FROM green_trips
    WHERE source_file IN ('green_tripdata_2024-01.parquet', 'green_tripdata_2024-02.parquet',
                          'green_tripdata_2024-03.parquet', 'green_tripdata_2024-04.parquet',
                          'green_tripdata_2024-05.parquet', 'green_tripdata_2024-06.parquet')
), kept AS (
    SELECT * FROM raw
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND pickup_datetime < TIMESTAMP '2024-07-01 00:00:00'
      AND dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND payment_type IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
                     dropoff_location_id, fare_amount
        ORDER BY extracted_at DESC, taxi_type, payment_type, passenger_count NULLS FIRST,
                 trip_distance NULLS FIRST, total_amount NULLS FIRST) AS rn
    FROM kept
)
SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id,
       r.fare_amount, r.taxi_type, p.payment_type_name,
       CAST(r.passenger_count AS INTEGER) AS passenger_count, r.trip_distance, r.total_amount
FROM ranked r JOIN payment_types p ON r.payment_type = p.payment_type_id
WHERE r.rn = 1
