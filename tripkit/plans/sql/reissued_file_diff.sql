WITH f AS (SELECT * FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-02.parquet'),
bounds AS (SELECT min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM f),
tagged AS (
    SELECT f.* EXCLUDE (source_file, fetched_at),
           CASE WHEN fetched_at = last_at THEN 1 ELSE 0 END
           - CASE WHEN fetched_at = first_at THEN 1 ELSE 0 END AS d
    FROM f, bounds
), net AS (
    SELECT * EXCLUDE (d), sum(d) AS net FROM tagged GROUP BY ALL HAVING sum(d) <> 0
)
SELECT CASE WHEN net > 0 THEN 'added' ELSE 'removed' END AS change, * EXCLUDE (net),
       CAST(abs(net) AS BIGINT) AS copies
FROM net
