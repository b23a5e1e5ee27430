SELECT lpep_pickup_datetime FROM green_trips WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 1
