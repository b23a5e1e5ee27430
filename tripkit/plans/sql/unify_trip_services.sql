SELECT 'yellow' AS taxi_type, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, passenger_count, trip_distance, payment_type, fare_amount,
       tip_amount, total_amount, source_file
FROM ({{yellow_latest}})
UNION ALL
SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount, source_file
FROM ({{green_latest}})
