SELECT object_key,
       first_value(object_key) OVER (PARTITION BY content ORDER BY modified_at, object_key) AS original_key,
       octet_length(content) AS size_bytes, md5(content) AS md5, count(*) OVER (PARTITION BY content) AS copies
FROM landing_objects
WHERE ends_with(object_key, '.zip') AND octet_length(content) > 0
QUALIFY object_key != original_key
