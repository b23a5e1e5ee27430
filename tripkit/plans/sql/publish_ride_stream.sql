SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pulocationid, CAST(DOLocationID AS INTEGER) AS dolocationid,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, tip_amount, total_amount
FROM ({{green_latest}}) WHERE source_file = 'green_tripdata_2024-06.parquet'
