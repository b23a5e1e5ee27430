SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM trip_csv_lines GROUP BY 1
