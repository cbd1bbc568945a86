WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
), placed AS (
    SELECT *, string_split(object_key, '/') AS parts, unnest(range(len(string_split(object_key, '/')))) AS depth
    FROM objects
)
SELECT bucket_name,
       if(depth = 0, '', array_to_string(parts[:depth], '/') || '/') AS folder,
       depth::INTEGER AS depth,
       count(*) AS object_count,
       count(*) FILTER (depth = len(parts) - 1) AS direct_objects,
       sum(size_bytes)::BIGINT AS total_bytes
FROM placed
GROUP BY ALL
