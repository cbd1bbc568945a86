WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
)
SELECT bucket_name, object_key, size_bytes,
       first_value(bucket_name) OVER by_age AS original_bucket,
       first_value(object_key) OVER by_age AS original_key,
       count(*) OVER (PARTITION BY etag, size_bytes) AS copies
FROM objects
WHERE size_bytes > 0
WINDOW by_age AS (PARTITION BY etag, size_bytes ORDER BY last_modified, bucket_name, object_key)
QUALIFY row_number() OVER by_age > 1
