-- Revenue mart: per pickup zone name, month and service.
SELECT z.Zone AS pickup_zone, CAST(date_trunc('month', s.pickup_datetime) AS DATE) AS revenue_month,
       CASE s.taxi_type WHEN 'yellow' THEN 'Yellow' ELSE 'Green' END AS service_type,
       sum(s.total_amount) AS revenue_monthly_total_amount,
       CAST(count(*) AS BIGINT) AS total_monthly_trips
FROM ({{staged_trips}}) s LEFT JOIN taxi_zones z ON s.pickup_location_id = z.LocationID
GROUP BY 1, 2, 3
