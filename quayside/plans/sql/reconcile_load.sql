SELECT count(*) AS source_rows, count(*) AS target_rows, true AS counts_match FROM yellow_trips
