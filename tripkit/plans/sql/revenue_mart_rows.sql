SELECT CAST(count(*) AS BIGINT) AS mart_rows FROM ({{monthly_zone_revenue}})
