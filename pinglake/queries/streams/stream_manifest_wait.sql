WITH archives AS (
    SELECT object_key, object_key[:-5] || '.manifest.json' AS manifest_key, modified_at,
           modified_at + INTERVAL 600 SECOND AS deadline
    FROM landing_objects WHERE ends_with(object_key, '.zip')
)
SELECT a.object_key, manifest_key, CASE WHEN m.object_key IS NULL THEN 'timed_out' ELSE 'ready' END AS status,
       CASE WHEN m.object_key IS NULL THEN deadline ELSE greatest(a.modified_at, m.modified_at) END AS decided_at
FROM archives a LEFT JOIN landing_objects m ON m.object_key = manifest_key AND m.modified_at <= deadline
