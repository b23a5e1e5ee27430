SELECT * FROM ({{zone_trips_5m_windows}}) ORDER BY num_trips DESC, window_start, pulocationid LIMIT 3
