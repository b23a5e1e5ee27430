SELECT CAST(count(DISTINCT VendorID) AS BIGINT) AS distinct_vendors FROM ({{yellow_latest}})
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'
