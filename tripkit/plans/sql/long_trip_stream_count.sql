SELECT CAST(count(*) AS BIGINT) AS long_trips FROM ({{decode_ride_messages}}) WHERE trip_distance > 5
