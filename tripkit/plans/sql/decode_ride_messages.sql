-- Ride messages that are JSON objects, fields typed by exact name; integers may be written as 1.0.
WITH m AS (
    SELECT topic_partition, msg_offset, value FROM ride_messages
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), n AS (
    SELECT topic_partition, msg_offset,
           CASE WHEN json_type(value, '$.lpep_pickup_datetime') = 'VARCHAR'
                THEN json_extract_string(value, '$.lpep_pickup_datetime') END AS lpep_pickup_datetime,
           CASE WHEN json_type(value, '$.lpep_dropoff_datetime') = 'VARCHAR'
                THEN json_extract_string(value, '$.lpep_dropoff_datetime') END AS lpep_dropoff_datetime,
           CASE WHEN json_type(value, '$.pulocationid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.pulocationid') AS DOUBLE) END AS pu,
           CASE WHEN json_type(value, '$.dolocationid') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.dolocationid') AS DOUBLE) END AS du,
           CASE WHEN json_type(value, '$.passenger_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.passenger_count') AS DOUBLE) END AS pc,
           CASE WHEN json_type(value, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.trip_distance') AS DOUBLE) END AS trip_distance,
           CASE WHEN json_type(value, '$.tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.tip_amount') AS DOUBLE) END AS tip_amount,
           CASE WHEN json_type(value, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.total_amount') AS DOUBLE) END AS total_amount
    FROM m
)
SELECT topic_partition, msg_offset, lpep_pickup_datetime, lpep_dropoff_datetime,
       CASE WHEN pu = floor(pu) THEN CAST(pu AS INTEGER) END AS pulocationid,
       CASE WHEN du = floor(du) THEN CAST(du AS INTEGER) END AS dolocationid,
       CASE WHEN pc = floor(pc) THEN CAST(pc AS INTEGER) END AS passenger_count,
       trip_distance, tip_amount, total_amount,
       try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS event_time
FROM n
