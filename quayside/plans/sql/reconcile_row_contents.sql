FROM (
    SELECT * EXCLUDE (in_source),
           count(*) FILTER (in_source) AS source_copies,
           count(*) FILTER (NOT in_source) AS target_copies
    FROM (SELECT *, true AS in_source FROM reissued_trips UNION ALL SELECT *, false FROM yellow_trips)
    WHERE file_month IN (SELECT file_month FROM reissued_trips INTERSECT SELECT file_month FROM yellow_trips)
    GROUP BY ALL
)
WHERE source_copies <> target_copies
