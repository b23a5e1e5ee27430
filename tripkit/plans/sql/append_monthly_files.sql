SELECT * FROM ({{yellow_2024_files}})
