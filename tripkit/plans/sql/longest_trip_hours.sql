SELECT max((epoch(date_trunc('second', tpep_dropoff_datetime))
            - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0) AS trip_length
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-06.parquet'
