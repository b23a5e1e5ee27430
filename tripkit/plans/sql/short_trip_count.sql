SELECT CAST(count(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND lpep_pickup_datetime < TIMESTAMP '2024-04-01'
  AND trip_distance <= 1
