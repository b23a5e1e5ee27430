WITH t AS (
    SELECT source_file, tpep_pickup_datetime AS pickup FROM ({{yellow_latest}})
    UNION ALL SELECT source_file, lpep_pickup_datetime FROM ({{green_latest}})
), m AS (
    SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS TIMESTAMP) AS start FROM t
)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup < start) AS BIGINT) AS before_month,
       CAST(count(*) FILTER (WHERE pickup >= start + INTERVAL 1 MONTH) AS BIGINT) AS after_month,
       min(pickup) AS min_pickup, max(pickup) AS max_pickup
FROM m GROUP BY 1
