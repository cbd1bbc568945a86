WITH first_served AS (
    SELECT object_key, min(request_id) AS landed_by, arg_min(content, request_id) AS content
    FROM load_requests JOIN source_files USING (source_uri)
    WHERE http_status = 200 AND content IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT request_id,
           CASE
               WHEN object_key IS NULL
                 OR list_bool_or([part[:1] IN ('', '.', '_') FOR part IN string_split(object_key, '/')])
                   THEN 'rejected'
               WHEN raw_objects.content IS NOT NULL OR request_id > landed_by THEN 'skipped'
               WHEN request_id = landed_by THEN 'landed'
               ELSE 'failed'
           END AS status,
           coalesce(raw_objects.content, first_served.content) AS stored
    FROM load_requests
    LEFT JOIN raw_objects USING (object_key)
    LEFT JOIN first_served USING (object_key)
)
SELECT request_id, status,
       if(status IN ('landed', 'skipped'), octet_length(stored), NULL) AS size_bytes,
       if(status IN ('landed', 'skipped'), sha256(stored), NULL) AS sha256
FROM outcomes
