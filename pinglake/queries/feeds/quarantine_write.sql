SELECT object_key, failure_reason AS quarantine_reason, expected_md5, computed_md5,
       'status=quarantined&pipeline=incident-ingest' AS tags, o.size_bytes AS stored_bytes, o.md5 AS stored_md5,
       false AS in_landing
FROM {{feed_verdicts}} LEFT JOIN {{object_md5}} o USING (object_key)
WHERE route = 'quarantine'
