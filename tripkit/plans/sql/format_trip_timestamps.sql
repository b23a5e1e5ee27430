SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee, source_file,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS fetched_at
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-01.parquet'
