WITH trips AS (
    SELECT file_month, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           dense_rank() OVER (ORDER BY struct_pack(*COLUMNS(* EXCLUDE (file_month)))) AS trip
    FROM yellow_trips
)
SELECT file_month, pickup_month,
       date_diff('month', pickup_month, file_month)::INTEGER AS months_late,
       count(*) AS row_count,
       count(*) FILTER (trip IN (SELECT trip FROM trips WHERE pickup_month = file_month)) AS also_in_own_file
FROM trips
WHERE pickup_month <> file_month
GROUP BY file_month, pickup_month
