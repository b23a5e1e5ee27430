SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS total_trips FROM ({{monthly_zone_revenue}})
WHERE service_type = 'Green' AND revenue_month = DATE '2024-03-01'
