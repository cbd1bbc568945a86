SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, vendorid,
       count(*) AS row_count,
       count(*) FILTER (tpep_pickup_datetime < file_month) AS late_rows
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
