SELECT bucket_name, object_key,
       min(listed_on) AS first_listed,
       max(listed_on) AS last_listed,
       arg_max(size_bytes, listed_on) AS size_bytes,
       arg_max(last_modified, listed_on) AS last_modified,
       arg_max(etag, listed_on) AS etag,
       max(listed_on) = (SELECT max(listed_on) FROM object_listing) AS present
FROM object_listing
GROUP BY bucket_name, object_key
