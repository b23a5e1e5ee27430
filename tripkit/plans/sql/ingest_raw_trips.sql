SELECT VendorID AS vendor_id,
       date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
       date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee,
       CAST(NULL AS BIGINT) AS trip_type, 'yellow' AS taxi_type, source_file, fetched_at AS extracted_at
FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2024-0_.parquet'
UNION ALL
SELECT VendorID, NULL, NULL, date_trunc('second', lpep_pickup_datetime),
       date_trunc('second', lpep_dropoff_datetime), passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, NULL,
       ehail_fee, trip_type, 'green', source_file, fetched_at
FROM green_trips WHERE source_file LIKE 'green_tripdata_2024-0_.parquet'
