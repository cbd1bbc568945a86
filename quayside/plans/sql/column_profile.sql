WITH numbers AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, file_month, store_and_fwd_flag))::DOUBLE
        FROM yellow_trips
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), times AS (
    FROM (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, file_month::TIMESTAMP AS file_month FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       min(cell) FILTER (isfinite(cell)) AS min_number, max(cell) FILTER (isfinite(cell)) AS max_number,
       NULL::TIMESTAMP AS min_time, NULL::TIMESTAMP AS max_time
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(cell), count(DISTINCT cell), NULL, NULL, min(cell), max(cell)
FROM times GROUP BY column_name
UNION ALL
SELECT 'store_and_fwd_flag', count(*), count(*) - count(store_and_fwd_flag), count(DISTINCT store_and_fwd_flag),
       NULL, NULL, NULL, NULL
FROM yellow_trips
