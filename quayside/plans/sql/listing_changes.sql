WITH objects AS (
    SELECT DISTINCT * FROM object_listing
), steps AS (
    SELECT listed_on AS later_day, lag(listed_on) OVER (ORDER BY listed_on) AS earlier_day
    FROM (SELECT DISTINCT listed_on FROM objects)
    QUALIFY earlier_day IS NOT NULL
)
SELECT later_day AS listed_on, bucket_name, object_key,
       CASE
           WHEN earlier.etag IS NULL THEN 'added'
           WHEN later.etag IS NULL THEN 'removed'
           WHEN earlier.etag <> later.etag OR earlier.size_bytes <> later.size_bytes THEN 'rewritten'
           WHEN earlier.last_modified <> later.last_modified THEN 'touched'
       END AS change_kind,
       earlier.size_bytes AS old_bytes,
       later.size_bytes AS new_bytes
FROM (FROM objects JOIN steps ON listed_on = earlier_day) AS earlier
FULL JOIN (FROM objects JOIN steps ON listed_on = later_day) AS later USING (later_day, bucket_name, object_key)
WHERE change_kind IS NOT NULL
