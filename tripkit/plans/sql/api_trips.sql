-- API trip records of the pages read before the first absent or empty page.
WITH full_pages AS (
    SELECT page_number FROM api_trip_pages
    WHERE page_number >= 1 AND coalesce(json_array_length(body), 0) > 0
), stop AS (
    SELECT min(p) AS stop FROM (SELECT 1 AS p UNION ALL SELECT page_number + 1 FROM full_pages)
    WHERE p NOT IN (SELECT page_number FROM full_pages)
), objs AS (
    SELECT unnest(from_json(body, '[{"vendor_name":"VARCHAR","Trip_Pickup_DateTime":"VARCHAR","Trip_Dropoff_DateTime":"VARCHAR","Passenger_Count":"BIGINT","Trip_Distance":"DOUBLE","Start_Lon":"DOUBLE","Start_Lat":"DOUBLE","End_Lon":"DOUBLE","End_Lat":"DOUBLE","Rate_Code":"VARCHAR","store_and_forward":"VARCHAR","Payment_Type":"VARCHAR","Fare_Amt":"DOUBLE","surcharge":"DOUBLE","mta_tax":"DOUBLE","Tip_Amt":"DOUBLE","Tolls_Amt":"DOUBLE","Total_Amt":"DOUBLE"}]')) AS o
    FROM api_trip_pages, stop WHERE page_number >= 1 AND page_number < stop.stop
)
SELECT o.vendor_name AS vendor_name,
       try_strptime(o.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       try_strptime(o.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       o.Passenger_Count AS passenger_count, o.Trip_Distance AS trip_distance,
       o.Start_Lon AS start_lon, o.Start_Lat AS start_lat, o.End_Lon AS end_lon, o.End_Lat AS end_lat,
       o.Rate_Code AS rate_code, o.store_and_forward AS store_and_forward,
       o.Payment_Type AS payment_type, o.Fare_Amt AS fare_amt, o.surcharge AS surcharge,
       o.mta_tax AS mta_tax, o.Tip_Amt AS tip_amt, o.Tolls_Amt AS tolls_amt, o.Total_Amt AS total_amt
FROM objs
