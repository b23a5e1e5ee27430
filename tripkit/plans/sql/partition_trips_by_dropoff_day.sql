SELECT * EXCLUDE (source_file), CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM ({{yellow_2024_files}})
