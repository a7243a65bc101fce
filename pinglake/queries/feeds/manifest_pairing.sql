WITH feeds AS (
    SELECT object_key,
           coalesce(r.manifest_key, regexp_replace(object_key, '\.zip$', '') || '.manifest.json') AS manifest_key
    FROM (SELECT object_key FROM ingest_requests
          UNION SELECT object_key FROM landing_objects WHERE ends_with(object_key, '.zip'))
    LEFT JOIN {{first_requests}} r USING (object_key)
)
SELECT object_key, manifest_key,
       object_key IN (SELECT object_key FROM landing_objects) AS has_archive,
       manifest_key IN (SELECT object_key FROM landing_objects) AS has_manifest,
       (SELECT count(DISTINCT request_id) FROM ingest_requests r WHERE r.object_key = feeds.object_key) AS request_count
FROM feeds
UNION ALL
SELECT NULL, object_key, false, true, 0 FROM landing_objects
WHERE ends_with(object_key, '.manifest.json') AND object_key NOT IN (SELECT manifest_key FROM feeds)
