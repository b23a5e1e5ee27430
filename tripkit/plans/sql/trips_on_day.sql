SELECT CAST(count(*) AS BIGINT) AS trips FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2024-06.parquet'
  AND tpep_pickup_datetime >= TIMESTAMP '2024-06-15' AND tpep_pickup_datetime < TIMESTAMP '2024-06-16'
