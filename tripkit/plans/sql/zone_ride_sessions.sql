WITH r AS (
    SELECT pulocationid, event_time FROM ({{decode_ride_messages}})
    WHERE event_time IS NOT NULL AND pulocationid IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time > lag(event_time) OVER w + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
    FROM r WINDOW w AS (PARTITION BY pulocationid ORDER BY event_time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY pulocationid ORDER BY event_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
)
SELECT pulocationid, min(event_time) AS session_start,
       max(event_time) + INTERVAL 5 MINUTE AS session_end, CAST(count(*) AS BIGINT) AS num_trips
FROM numbered GROUP BY pulocationid, sid
