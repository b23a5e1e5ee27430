-- A ride is late when its window ended by the latest event time of all earlier broker hours less 10 minutes.
WITH rides AS (
    SELECT d.*, date_trunc('hour', r.broker_time) AS hour, floor(epoch(event_time) / 300) * 300 AS window_start
    FROM ({{decode_ride_messages}}) d JOIN ride_messages r USING (topic_partition, msg_offset)
    WHERE event_time IS NOT NULL
), hours AS (
    SELECT hour, max(max(epoch(event_time))) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS watermark
    FROM rides GROUP BY hour
)
SELECT to_timestamp(window_start) AS window_start, pulocationid,
       count(*) FILTER (WHERE watermark IS NULL OR window_start + 300 > watermark) AS num_trips,
       count(*) FILTER (WHERE window_start + 300 <= watermark) AS num_late
FROM rides JOIN hours USING (hour) WHERE pulocationid IS NOT NULL GROUP BY 1, 2
