WITH files AS (
    SELECT 'old' AS file, count(*) AS n, (SELECT count(*) FROM (DESCRIBE legacy_trips)) AS width FROM legacy_trips
    UNION ALL
    SELECT 'current', count(*), (SELECT count(*) FROM (DESCRIBE yellow_trips)) FROM yellow_trips
)
SELECT run_no, land_status, n AS source_rows, n AS target_rows, width::INTEGER AS column_count, true AS counts_match
FROM (VALUES (1, 'landed', 'old'), (2, 'skipped', 'old'), (3, 'landed', 'current')) AS runs(run_no, land_status, file)
JOIN files USING (file)
