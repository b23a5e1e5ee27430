SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, pulocationid,
       CAST(count(*) AS BIGINT) AS num_trips
FROM ({{decode_ride_messages}})
WHERE event_time IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2
