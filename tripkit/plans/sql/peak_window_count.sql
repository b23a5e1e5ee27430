SELECT max(num_trips) AS max_num_trips FROM ({{zone_trips_5m_windows}})
