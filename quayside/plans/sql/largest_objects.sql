WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
)
SELECT bucket_name,
       row_number() OVER (PARTITION BY bucket_name ORDER BY size_bytes DESC, object_key)::INTEGER AS size_rank,
       object_key, size_bytes,
       round_even(size_bytes * 10 / 1048576, 0) / 10 AS size_mb
FROM objects
QUALIFY size_rank <= 20
