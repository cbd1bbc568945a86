WITH current AS (
    SELECT * EXCLUDE (file_month) FROM yellow_trips WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
    UNION
    SELECT * EXCLUDE (file_month) FROM reissued_trips
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, borough, zone_name,
       count(*) - count(*) FILTER (total_amount < 0) AS trips,
       count(*) FILTER (total_amount < 0) AS refunds,
       sum(CASE WHEN abs(total_amount) <= 1e9 THEN round(total_amount * 100)::BIGINT ELSE 0 END)::BIGINT AS total_cents,
       sum(CASE WHEN abs(tip_amount) <= 1e9 THEN round(tip_amount * 100)::BIGINT ELSE 0 END)::BIGINT AS tip_cents
FROM current LEFT JOIN taxi_zones ON pulocationid = locationid
GROUP BY ALL
