SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       CAST(round(round(sum(tip_amount), 6)) AS DECIMAL(10, 0)) AS total_tip_amount
FROM ({{decode_ride_messages}})
WHERE event_time IS NOT NULL GROUP BY 1
