SELECT DISTINCT * EXCLUDE (file_month) FROM yellow_trips
