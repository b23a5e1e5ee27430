WITH y AS (
    SELECT source_file, count(*) AS n FROM ({{yellow_latest}})
    GROUP BY source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
             trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
             fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
             total_amount, congestion_surcharge, Airport_fee
), g AS (
    SELECT source_file, count(*) AS n FROM ({{green_latest}})
    GROUP BY source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
             RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
             extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
             total_amount, payment_type, trip_type, congestion_surcharge
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT * FROM y UNION ALL SELECT * FROM g) GROUP BY 1
