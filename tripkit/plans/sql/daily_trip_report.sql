-- Daily report over the staged trips: per day, service and payment name.
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name,
       CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       avg(passenger_count) AS avg_passengers_per_trip,
       sum(trip_distance) AS total_distance, avg(trip_distance) AS avg_distance_per_trip,
       sum(fare_amount) AS total_fare_amount, avg(fare_amount) AS avg_fare_per_trip,
       sum(total_amount) AS total_amount, avg(total_amount) AS avg_total_amount_per_trip
FROM ({{staged_trips}}) s
WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-07-01'
GROUP BY 1, 2, 3
ORDER BY trip_date DESC, taxi_type, payment_type_name
