SELECT * FROM yellow_trips
UNION ALL
SELECT * FROM reissued_trips WHERE file_month NOT IN (SELECT file_month FROM yellow_trips)
