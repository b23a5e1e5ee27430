-- Trips cut at midnight; the running count after all starts and ends of a moment.
WITH days AS (
    SELECT CAST(d AS DATE) AS trip_date FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(d)
), parts AS (
    SELECT trip_date, taxi_type, greatest(pickup_datetime, CAST(trip_date AS TIMESTAMP)) AS a,
           least(dropoff_datetime, CAST(trip_date + 1 AS TIMESTAMP)) AS b
    FROM ({{staged_trips}}) JOIN days ON pickup_datetime < trip_date + 1 AND dropoff_datetime > trip_date
    WHERE dropoff_datetime > pickup_datetime
), moments AS (
    SELECT trip_date, taxi_type, moment, sum(change) AS change
    FROM (SELECT trip_date, taxi_type, a AS moment, 1 AS change FROM parts UNION ALL SELECT trip_date, taxi_type, b, -1 FROM parts)
    GROUP BY 1, 2, 3
), counts AS (
    SELECT *, sum(change) OVER (PARTITION BY trip_date, taxi_type ORDER BY moment) AS trips FROM moments
), peaks AS (
    SELECT trip_date, taxi_type, max(trips) AS peak_trips FROM counts GROUP BY 1, 2
)
SELECT trip_date, taxi_type, CAST(peak_trips AS BIGINT) AS peak_trips, min(moment) AS peak_start,
       (SELECT sum(epoch(b) - epoch(a)) / 3600 FROM parts p WHERE p.trip_date = peaks.trip_date AND p.taxi_type = peaks.taxi_type) AS trip_hours
FROM peaks JOIN counts USING (trip_date, taxi_type) WHERE trips = peak_trips GROUP BY ALL
