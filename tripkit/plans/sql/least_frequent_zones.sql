SELECT z.Zone AS zone, CAST(count(*) AS BIGINT) AS trip_count
FROM yellow_trips y LEFT JOIN taxi_zones z ON y.PULocationID = z.LocationID
WHERE y.source_file = 'yellow_tripdata_2024-06.parquet'
GROUP BY 1 ORDER BY trip_count ASC, zone ASC NULLS LAST LIMIT 10
