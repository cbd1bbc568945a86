SELECT object_key, source_uri,
       CASE
           WHEN source_uri IS NULL THEN 'unrequested'
           WHEN served.content IS NULL THEN 'source_gone'
           WHEN landed.content = served.content THEN 'same'
           WHEN starts_with(hex(served.content), hex(landed.content)) THEN 'cut_off'
           ELSE 'differs'
       END AS verdict,
       octet_length(landed.content) AS landed_bytes,
       octet_length(served.content) AS source_bytes
FROM raw_objects AS landed
LEFT JOIN (
    SELECT object_key, arg_max(source_uri, request_id) AS source_uri
    FROM load_requests WHERE source_uri IS NOT NULL GROUP BY ALL
) USING (object_key)
LEFT JOIN (FROM source_files WHERE http_status = 200) AS served USING (source_uri)
