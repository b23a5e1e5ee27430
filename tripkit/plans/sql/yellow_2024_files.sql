-- The six yellow 2024 month files at their latest downloads, with the file name.
SELECT * EXCLUDE (fetched_at) FROM ({{yellow_latest}})
WHERE source_file IN ('yellow_tripdata_2024-01.parquet', 'yellow_tripdata_2024-02.parquet',
                      'yellow_tripdata_2024-03.parquet', 'yellow_tripdata_2024-04.parquet',
                      'yellow_tripdata_2024-05.parquet', 'yellow_tripdata_2024-06.parquet')
