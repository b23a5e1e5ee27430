SELECT * FROM ({{api_trips}}) WHERE trip_dropoff_date_time >= TIMESTAMP '2009-06-01 00:00:00'
