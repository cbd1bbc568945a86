WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
), monthly AS (
    SELECT bucket_name, size_bytes,
           regexp_replace(object_key, '_[0-9-]{7}\.parquet$', '') AS series,
           try_cast(regexp_extract(object_key, '([0-9-]{7})\.parquet$', 1) || '-01' AS DATE) AS missing_month
    FROM objects
    WHERE regexp_matches(object_key, '_(19|20)[0-9][0-9]-(0[1-9]|1[0-2])\.parquet$')
), spans AS (
    SELECT bucket_name, series,
           unnest(generate_series(min(missing_month), max(missing_month), INTERVAL 1 MONTH))::DATE AS missing_month
    FROM monthly
    GROUP BY bucket_name, series
)
SELECT bucket_name, series, missing_month, if(size_bytes IS NULL, 'absent', 'empty') AS reason
FROM spans LEFT JOIN monthly USING (bucket_name, series, missing_month)
WHERE coalesce(size_bytes, 0) = 0
