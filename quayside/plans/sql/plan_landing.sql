WITH wanted AS (
    SELECT object_key, count(*) AS requests, count(DISTINCT source_uri) AS sources
    FROM load_requests
    WHERE NOT list_bool_or([part[:1] IN ('', '.', '_') FOR part IN string_split(object_key, '/')])
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT object_key, size_bytes
    FROM object_listing
    WHERE listed_on = (SELECT max(listed_on) FROM object_listing) AND bucket_name = 'raw'
)
SELECT object_key,
       CASE WHEN requests IS NULL THEN 'unrequested' WHEN size_bytes IS NULL THEN 'land' ELSE 'skip' END AS action,
       coalesce(requests, 0) AS request_count,
       coalesce(sources, 0) AS source_count,
       size_bytes
FROM wanted FULL JOIN listed USING (object_key)
