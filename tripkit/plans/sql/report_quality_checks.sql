WITH r AS ({{daily_trip_report}})
SELECT 'reports.trips_report' AS table_name, column_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed
FROM (
    SELECT 'total_trips' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE total_trips IS NULL) AS v FROM r
    UNION ALL SELECT 'total_fare_amount', 'not_null', count(*) FILTER (WHERE total_fare_amount IS NULL) FROM r
    UNION ALL SELECT 'avg_fare_per_trip', 'not_null', count(*) FILTER (WHERE avg_fare_per_trip IS NULL) FROM r
    UNION ALL SELECT 'total_amount', 'not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM r
    UNION ALL SELECT 'avg_total_amount_per_trip', 'not_null', count(*) FILTER (WHERE avg_total_amount_per_trip IS NULL) FROM r
    UNION ALL SELECT 'total_trips', 'non_negative', count(*) FILTER (WHERE total_trips < 0) FROM r
    UNION ALL SELECT 'total_passengers', 'non_negative', count(*) FILTER (WHERE total_passengers < 0) FROM r
    UNION ALL SELECT 'avg_passengers_per_trip', 'non_negative', count(*) FILTER (WHERE avg_passengers_per_trip < 0) FROM r
    UNION ALL SELECT 'total_distance', 'non_negative', count(*) FILTER (WHERE total_distance < 0) FROM r
    UNION ALL SELECT 'avg_distance_per_trip', 'non_negative', count(*) FILTER (WHERE avg_distance_per_trip < 0) FROM r
    UNION ALL SELECT 'trip_date,taxi_type,payment_type_name', 'unique',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT trip_date, taxi_type, payment_type_name FROM r)) FROM r
)
