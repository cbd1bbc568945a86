WITH checked AS (
    SELECT *,
           lower(namespace_name || '.' || table_name) AS target,
           CASE
               WHEN source_uri IS NULL OR NOT starts_with(source_uri, 'https://') OR contains(source_uri, ' ')
                   THEN 'bad_source'
               WHEN object_key IS NULL
                 OR list_bool_or([part[:1] IN ('', '.', '_') FOR part IN string_split(object_key, '/')])
                   THEN 'bad_key'
               WHEN NOT regexp_full_match(coalesce(namespace_name, ''), '[A-Za-z0-9_]+')
                 OR NOT regexp_full_match(coalesce(table_name, ''), '[A-Za-z0-9_]+')
                   THEN 'bad_name'
           END AS flaw
    FROM load_requests
)
SELECT request_id,
       CASE
           WHEN source_uri <> first_value(source_uri) OVER same_key THEN 'key_conflict'
           WHEN request_id > min(request_id) OVER (PARTITION BY object_key, source_uri, target) THEN 'repeat'
           ELSE 'ok'
       END AS verdict,
       target,
       first_value(request_id) OVER same_key AS owner_request_id
FROM checked
WHERE flaw IS NULL
WINDOW same_key AS (PARTITION BY object_key ORDER BY request_id)
UNION ALL
SELECT request_id, flaw, NULL, NULL FROM checked WHERE flaw IS NOT NULL
