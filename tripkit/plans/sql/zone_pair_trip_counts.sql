SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone, CAST(count(*) AS BIGINT) AS trips,
       sum(y.total_amount) AS total_amount
FROM ({{yellow_latest}}) y
LEFT JOIN taxi_zones p ON y.PULocationID = p.LocationID
LEFT JOIN taxi_zones d ON y.DOLocationID = d.LocationID
GROUP BY 1, 2
