SELECT row_number() OVER ()::INTEGER AS row_no, *
FROM (FROM yellow_trips ORDER BY tpep_pickup_datetime NULLS LAST, COLUMNS(*) NULLS LAST LIMIT 10)
