-- Report groups whose staged trips differ without and with the later downloads of February.
WITH states AS (
    SELECT 'old' AS state, * FROM ({{trip_states}}) WHERE NOT is_later UNION ALL SELECT 'new', * FROM ({{trip_states}})
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY extracted_at DESC, taxi_type, payment_type, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
                 total_amount NULLS FIRST) AS place
    FROM states WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'
      AND dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND payment_type IS NOT NULL
), staged AS (
    SELECT state, CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name, pickup_datetime, dropoff_datetime,
           pickup_location_id, dropoff_location_id, fare_amount, passenger_count, trip_distance, total_amount
    FROM ranked JOIN payment_types ON payment_type = payment_type_id WHERE place = 1
), differing AS (
    SELECT DISTINCT trip_date, taxi_type, payment_type_name FROM (
        (SELECT * EXCLUDE (state) FROM staged WHERE state = 'old' EXCEPT ALL SELECT * EXCLUDE (state) FROM staged WHERE state = 'new')
        UNION ALL
        (SELECT * EXCLUDE (state) FROM staged WHERE state = 'new' EXCEPT ALL SELECT * EXCLUDE (state) FROM staged WHERE state = 'old'))
)
SELECT trip_date, taxi_type, payment_type_name, count(*) FILTER (WHERE state = 'old') AS old_total_trips,
       count(*) FILTER (WHERE state = 'new') AS new_total_trips, sum(total_amount) FILTER (WHERE state = 'old') AS old_total_amount,
       sum(total_amount) FILTER (WHERE state = 'new') AS new_total_amount
FROM staged JOIN differing USING (trip_date, taxi_type, payment_type_name) GROUP BY 1, 2, 3
