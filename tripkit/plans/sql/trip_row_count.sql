SELECT CAST(count(*) AS BIGINT) AS trips FROM ({{yellow_latest}})
