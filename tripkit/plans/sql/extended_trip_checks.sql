WITH s AS ({{staged_trips}})
SELECT 'staging.trips' AS table_name, column_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM (
    SELECT 'fare_amount' AS column_name, 'positive' AS check_name, count(*) FILTER (WHERE fare_amount <= 0) AS v FROM s
    UNION ALL SELECT 'total_amount', 'positive', count(*) FILTER (WHERE total_amount <= 0) FROM s
    UNION ALL SELECT 'taxi_type', 'accepted_values', count(*) FILTER (WHERE taxi_type NOT IN ('yellow', 'green')) FROM s
    UNION ALL SELECT 'payment_type_name', 'accepted_values',
        count(*) FILTER (WHERE payment_type_name NOT IN (SELECT payment_type_name FROM payment_types)) FROM s
    UNION ALL SELECT 'dropoff_datetime', 'dropoff_not_before_pickup', count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) FROM s
)
