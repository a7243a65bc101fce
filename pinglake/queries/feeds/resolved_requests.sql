-- The distinct requests, each with the manifest that it means.
SELECT DISTINCT * REPLACE (
    coalesce(manifest_key, regexp_replace(object_key, '\.zip$', '') || '.manifest.json') AS manifest_key
)
FROM ingest_requests
