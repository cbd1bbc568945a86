SELECT vendorid, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT vendorid, tpep_pickup_datetime AS gap_end,
           lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime) AS gap_start
    FROM yellow_trips
    WHERE vendorid IS NOT NULL AND date_trunc('month', tpep_pickup_datetime) = file_month
)
WHERE gap_end > gap_start + INTERVAL 6 HOURS
