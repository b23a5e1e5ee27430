WITH firsts AS (
    SELECT t.* FROM yellow_trips t
    JOIN (SELECT source_file, min(fetched_at) AS fetched_at FROM yellow_trips GROUP BY 1) f
      USING (source_file, fetched_at)
)
SELECT * FROM firsts
WHERE source_file <> 'yellow_tripdata_2024-02.parquet' AND source_file LIKE 'yellow_tripdata_2024-0_.parquet'
UNION ALL
SELECT * FROM ({{yellow_latest}}) WHERE source_file = 'yellow_tripdata_2024-02.parquet'
