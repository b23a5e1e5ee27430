SELECT zone, total_amount FROM (
    SELECT z.Zone AS zone, sum(g.total_amount) AS total_amount
    FROM green_trips g LEFT JOIN taxi_zones z ON g.PULocationID = z.LocationID
    WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-03-18' AND g.lpep_pickup_datetime < TIMESTAMP '2024-04-19'
    GROUP BY 1)
WHERE total_amount IS NOT NULL
ORDER BY round(total_amount, 2) DESC, zone ASC NULLS LAST LIMIT 1
