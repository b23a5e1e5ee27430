-- A month's run sees the downloads that arrived before the 10th of the next month.
WITH raw AS (
    SELECT * FROM ({{trip_states}}) WHERE dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND payment_type IS NOT NULL
      AND pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'
), states AS (
    SELECT 'rebuilt' AS state, * FROM raw UNION ALL
    SELECT 'scheduled', * FROM raw
    WHERE extracted_at < date_trunc('month', pickup_datetime) + INTERVAL 1 MONTH + INTERVAL 9 DAY
), staged AS (
    SELECT state, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
           {'t': taxi_type, 'p': payment_type_name, 'n': passenger_count, 'd': trip_distance, 'a': total_amount} AS trip, total_amount
    FROM states LEFT JOIN payment_types ON payment_type = payment_type_id
    QUALIFY row_number() OVER (
        PARTITION BY state, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY extracted_at DESC, taxi_type, payment_type, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
                 total_amount NULLS FIRST) = 1 AND payment_type_name IS NOT NULL
)
SELECT * FROM (
    SELECT CAST(coalesce(s.pickup_datetime, r.pickup_datetime) AS DATE) AS trip_date,
           count(*) FILTER (WHERE s.state IS NULL) AS missing_trips, count(*) FILTER (WHERE r.state IS NULL) AS surplus_trips,
           count(*) FILTER (WHERE s.state IS NOT NULL AND r.state IS NOT NULL AND s.trip IS DISTINCT FROM r.trip) AS outdated_trips,
           sum(s.total_amount) AS scheduled_amount, sum(r.total_amount) AS rebuilt_amount
    FROM (SELECT * FROM staged WHERE state = 'scheduled') s FULL JOIN (SELECT * FROM staged WHERE state = 'rebuilt') r
      ON s.pickup_datetime = r.pickup_datetime AND s.dropoff_datetime = r.dropoff_datetime AND s.fare_amount = r.fare_amount
     AND s.pickup_location_id = r.pickup_location_id AND s.dropoff_location_id = r.dropoff_location_id
    GROUP BY 1)
WHERE missing_trips + surplus_trips + outdated_trips > 0
