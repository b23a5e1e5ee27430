WITH judged AS (
    SELECT *, CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL OR fare_amount IS NULL OR payment_type IS NULL THEN 'missing'
                   WHEN pickup_datetime < TIMESTAMP '2024-01-01' OR pickup_datetime >= TIMESTAMP '2024-07-01' THEN 'out' ELSE 'eligible' END AS state
    FROM ({{trip_states}})
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY extracted_at DESC, taxi_type, payment_type, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
                 total_amount NULLS FIRST, source_file) AS place
    FROM judged
)
SELECT taxi_type, source_file, extracted_at, count(*) AS raw_rows, count(*) FILTER (WHERE state = 'missing') AS missing_value,
       count(*) FILTER (WHERE state = 'out') AS out_of_range, count(*) FILTER (WHERE state = 'eligible' AND place > 1) AS superseded,
       count(*) FILTER (WHERE state = 'eligible' AND place = 1 AND payment_type_name IS NULL) AS unnamed_payment,
       count(*) FILTER (WHERE state = 'eligible' AND place = 1 AND payment_type_name IS NOT NULL) AS staged
FROM ranked LEFT JOIN payment_types ON payment_type = payment_type_id GROUP BY 1, 2, 3
