SELECT tpep_pickup_datetime::DATE AS pickup_date,
       count(*) AS row_count,
       count(DISTINCT file_month) AS file_months,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips
GROUP BY ALL
