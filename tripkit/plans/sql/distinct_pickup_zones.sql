SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS zones FROM ({{yellow_latest}})
