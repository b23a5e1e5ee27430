SELECT min(trip_dropoff_date_time) AS min_dropoff, max(trip_dropoff_date_time) AS max_dropoff FROM ({{api_trips}})
