SELECT d.Zone AS dropoff_zone, g.tip_amount
FROM green_trips g LEFT JOIN taxi_zones d ON g.DOLocationID = d.LocationID
WHERE g.PULocationID IN (SELECT LocationID FROM taxi_zones
                         WHERE Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 161))
  AND g.lpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-04-01'
  AND g.tip_amount IS NOT NULL
ORDER BY g.tip_amount DESC, g.lpep_pickup_datetime ASC, d.Zone ASC NULLS LAST LIMIT 1
