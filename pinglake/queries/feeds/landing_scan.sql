SELECT object_key, split_part(object_key, '/', 1) AS agency, size_bytes, md5
FROM {{object_md5}} WHERE ends_with(object_key, '.zip')
