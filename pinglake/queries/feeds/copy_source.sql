SELECT DISTINCT request_id, object_key, bucket || '/' || replace(url_encode(object_key), '%2F', '/') AS copy_source
FROM ingest_requests
