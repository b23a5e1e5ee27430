WITH s AS ({{staged_trips}})
SELECT 'staging.trips' AS table_name, column_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM (
    SELECT 'pickup_datetime' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE pickup_datetime IS NULL) AS v FROM s
    UNION ALL SELECT 'dropoff_datetime', 'not_null', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM s
    UNION ALL SELECT 'pickup_location_id', 'not_null', count(*) FILTER (WHERE pickup_location_id IS NULL) FROM s
    UNION ALL SELECT 'dropoff_location_id', 'not_null', count(*) FILTER (WHERE dropoff_location_id IS NULL) FROM s
    UNION ALL SELECT 'fare_amount', 'not_null', count(*) FILTER (WHERE fare_amount IS NULL) FROM s
    UNION ALL SELECT 'taxi_type', 'not_null', count(*) FILTER (WHERE taxi_type IS NULL) FROM s
    UNION ALL SELECT 'payment_type_name', 'not_null', count(*) FILTER (WHERE payment_type_name IS NULL) FROM s
    UNION ALL SELECT 'total_amount', 'not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM s
    UNION ALL SELECT 'passenger_count', 'non_negative', count(*) FILTER (WHERE passenger_count < 0) FROM s
    UNION ALL SELECT 'trip_distance', 'non_negative', count(*) FILTER (WHERE trip_distance < 0) FROM s
    UNION ALL SELECT 'pickup_datetime,dropoff_datetime,pickup_location_id,dropoff_location_id,fare_amount', 'unique',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount FROM s)) FROM s
)
