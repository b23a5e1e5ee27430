-- Yellow rows of each file at its latest download.
SELECT t.* FROM yellow_trips t
JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM yellow_trips GROUP BY 1) l
  USING (source_file, fetched_at)
