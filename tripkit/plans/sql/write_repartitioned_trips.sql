SELECT * EXCLUDE (source_file, fetched_at) FROM ({{yellow_latest}})
WHERE source_file = 'yellow_tripdata_2024-06.parquet'
