SELECT * FROM yellow_trips
UNION ALL BY NAME
SELECT * FROM legacy_trips
