SELECT pickup_zone, sum(revenue_monthly_total_amount) AS revenue FROM ({{monthly_zone_revenue}})
WHERE service_type = 'Green' AND revenue_month BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1 ORDER BY round(sum(revenue_monthly_total_amount), 2) DESC, pickup_zone ASC NULLS LAST
