SELECT table_name, table_name <> 'reissued_trips' AS expected, row_count IS NOT NULL AS found,
       row_count, width::INTEGER AS column_count
FROM (
    SELECT 'yellow_trips', count(*), (SELECT count(*) FROM (DESCRIBE yellow_trips)) FROM yellow_trips
    UNION ALL
    SELECT 'reissued_trips', count(*), (SELECT count(*) FROM (DESCRIBE reissued_trips)) FROM reissued_trips
    UNION ALL
    SELECT 'legacy_trips', count(*), (SELECT count(*) FROM (DESCRIBE legacy_trips)) FROM legacy_trips
    UNION ALL
    SELECT 'app_trips', count(*), (SELECT count(*) FROM (DESCRIBE app_trips)) FROM app_trips
    UNION ALL
    SELECT 'taxi_zones', count(*), (SELECT count(*) FROM (DESCRIBE taxi_zones)) FROM taxi_zones
    UNION ALL
    SELECT 'green_trips', NULL, NULL
) AS sizes(table_name, row_count, width)
