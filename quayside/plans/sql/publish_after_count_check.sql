SELECT file_month,
       coalesce(y.n, 0) AS previous_rows,
       coalesce(r.n, 0) AS offered_rows,
       CASE
           WHEN offered_rows = 0 THEN 'untouched'
           WHEN offered_rows * 100 < previous_rows * 99 THEN 'held'
           ELSE 'published'
       END AS decision,
       if(decision = 'published', offered_rows, previous_rows) AS table_rows
FROM (SELECT file_month, count(*) AS n FROM yellow_trips GROUP BY ALL) AS y
FULL JOIN (SELECT file_month, count(*) AS n FROM reissued_trips GROUP BY ALL) AS r USING (file_month)
