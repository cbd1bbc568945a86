WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
)
SELECT bucket_name,
       bool_or(created_at IS NOT NULL) AS registered,
       count(object_key) AS object_count,
       count(*) FILTER (size_bytes = 0) AS empty_objects,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       round_even(total_bytes * 10 / 1048576, 0) / 10 AS total_mb,
       max(last_modified) AS newest_modified
FROM objects FULL JOIN store_buckets USING (bucket_name)
GROUP BY bucket_name
