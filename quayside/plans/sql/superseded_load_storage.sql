WITH objects AS (
    SELECT DISTINCT * FROM object_listing WHERE listed_on = (SELECT max(listed_on) FROM object_listing)
), placed AS (
    SELECT bucket_name, parts[1] AS namespace_name, parts[2] AS table_name, parts[3] AS load_name, size_bytes,
           first_value(parts[3]) OVER (
               PARTITION BY bucket_name, parts[1], parts[2] ORDER BY last_modified DESC, parts[3] DESC
           ) AS newest_load
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM objects)
    WHERE bucket_name IN ('warehouse', 'gold') AND len(parts) >= 4 AND starts_with(parts[3], 'load-')
)
SELECT bucket_name, namespace_name, table_name, newest_load,
       count(DISTINCT load_name) AS load_count,
       sum(if(load_name = newest_load, size_bytes, 0))::BIGINT AS newest_bytes,
       count(*) FILTER (load_name <> newest_load) AS superseded_objects,
       sum(if(load_name = newest_load, 0, size_bytes))::BIGINT AS superseded_bytes
FROM placed
GROUP BY ALL
