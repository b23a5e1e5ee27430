-- Green rows of each file at its latest download.
SELECT t.* FROM green_trips t
JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM green_trips GROUP BY 1) l
  USING (source_file, fetched_at)
