SELECT object_key, octet_length(content) AS size_bytes, md5(content) AS md5 FROM landing_objects
