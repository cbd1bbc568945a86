SELECT grouping(file_month) = 1 AS is_total,
       file_month,
       count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS target_rows,
       target_rows - source_rows AS difference,
       target_rows = source_rows AS counts_match
FROM (SELECT file_month, true AS in_source FROM reissued_trips UNION ALL SELECT file_month, false FROM yellow_trips)
GROUP BY ROLLUP (file_month)
