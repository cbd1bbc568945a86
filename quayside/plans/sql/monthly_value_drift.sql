WITH cells AS (
    FROM (SELECT file_month, trip_distance, fare_amount, tip_amount, total_amount FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (trip_distance, fare_amount, tip_amount, total_amount))
), pairs AS (
    SELECT file_month, column_name, lag(file_month) OVER months AS previous_month,
           n AS value_count, lag(n) OVER months AS previous_count
    FROM (SELECT file_month, column_name, count(*) FILTER (isfinite(x)) AS n FROM cells GROUP BY ALL)
    WINDOW months AS (PARTITION BY column_name ORDER BY file_month)
    QUALIFY previous_month IS NOT NULL
), gaps AS (
    SELECT pairs.file_month, pairs.column_name,
           abs(sum((cells.file_month = pairs.file_month)::INTEGER) OVER up_to / value_count
               - sum((cells.file_month = previous_month)::INTEGER) OVER up_to / previous_count) AS gap
    FROM pairs
    JOIN cells ON cells.column_name = pairs.column_name AND cells.file_month IN (pairs.file_month, previous_month)
    WHERE isfinite(x) AND value_count > 0 AND previous_count > 0
    WINDOW up_to AS (PARTITION BY pairs.file_month, pairs.column_name ORDER BY x)
)
SELECT pairs.*, max(gap) AS distance
FROM pairs LEFT JOIN gaps USING (file_month, column_name)
GROUP BY ALL
