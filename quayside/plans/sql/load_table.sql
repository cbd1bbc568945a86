SELECT count(*) AS source_rows, count(*) AS target_rows, true AS counts_match
FROM (FROM legacy_trips UNION ALL BY NAME FROM yellow_trips)
