-- What the zone counts hold of the messages that arrived before each of four stops.
SELECT run, to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, pulocationid,
       CAST(count(*) AS BIGINT) AS num_trips
FROM ({{decode_ride_messages}}) d JOIN ride_messages r USING (topic_partition, msg_offset)
JOIN (VALUES (1, TIMESTAMPTZ '2024-10-01 12:00:00+00'), (2, TIMESTAMPTZ '2024-10-02 00:00:00+00'),
             (3, TIMESTAMPTZ '2024-10-02 12:00:00+00'), (4, TIMESTAMPTZ 'infinity')) s(run, stop) ON r.broker_time < s.stop
WHERE event_time IS NOT NULL AND pulocationid IS NOT NULL GROUP BY 1, 2, 3
