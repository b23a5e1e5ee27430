SELECT s.service, strftime(m.month_start, '%Y-%m') AS month,
       s.service || '_tripdata_' || strftime(m.month_start, '%Y-%m') || '.parquet' AS file_name,
       (s.service || '_tripdata_' || strftime(m.month_start, '%Y-%m') || '.parquet') IN (
           SELECT source_file FROM yellow_trips UNION SELECT source_file FROM green_trips) AS present
FROM (VALUES ('yellow'), ('green')) s(service),
     (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS month_start) m
