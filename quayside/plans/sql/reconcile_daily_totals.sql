WITH trips AS (
    SELECT file_month, tpep_pickup_datetime::DATE AS pickup_date, in_source,
           if(abs(total_amount) <= 1e9, round(total_amount * 100), 0)::BIGINT AS cents
    FROM (SELECT *, true AS in_source FROM reissued_trips UNION ALL SELECT *, false FROM yellow_trips)
)
SELECT file_month, pickup_date,
       count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS target_rows,
       sum(if(in_source, cents, 0))::BIGINT AS source_cents,
       sum(if(in_source, 0, cents))::BIGINT AS target_cents,
       source_rows = target_rows AND source_cents = target_cents AS totals_match
FROM trips
GROUP BY file_month, pickup_date
