-- Counts that change when names may differ in case and pickup times may hold a T.
WITH fields AS (
    SELECT topic_partition, msg_offset, value,
           list_filter(json_keys(value), lambda k: k = 'pulocationid') || list_filter(json_keys(value), lambda k: lower(k) = 'pulocationid') AS zone_names,
           list_filter(json_keys(value), lambda k: k = 'lpep_pickup_datetime') || list_filter(json_keys(value), lambda k: lower(k) = 'lpep_pickup_datetime') AS time_names
    FROM ride_messages WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
    SELECT CASE WHEN json_type(value, '$.' || zone_names[1]) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.' || zone_names[1]) AS DOUBLE) END AS zone,
           CASE WHEN json_type(value, '$.' || time_names[1]) = 'VARCHAR' THEN json_extract_string(value, '$.' || time_names[1]) END AS pickup
    FROM fields
), mended AS (
    SELECT to_timestamp(floor(epoch(coalesce(try_strptime(pickup, '%Y-%m-%d %H:%M:%S'), try_strptime(pickup, '%Y-%m-%dT%H:%M:%S'))) / 300) * 300) AS window_start,
           CASE WHEN zone = floor(zone) THEN CAST(zone AS INTEGER) END AS pulocationid, count(*) AS n
    FROM typed GROUP BY 1, 2
)
SELECT window_start, pulocationid, coalesce(num_trips, 0) AS old_num_trips, n AS new_num_trips
FROM mended LEFT JOIN ({{zone_trips_5m_windows}}) old USING (window_start, pulocationid)
WHERE window_start IS NOT NULL AND pulocationid IS NOT NULL AND n <> coalesce(num_trips, 0)
