WITH judged AS (
    SELECT r.*, m.md5 AS stated, o.md5 AS found, o.size_bytes AS found_bytes,
           CASE WHEN coalesce(m.status, 'absent') IN ('absent', 'too_large', 'not_json') THEN 'manifest_read_error'
                WHEN m.status = 'not_object' THEN NULL
                WHEN m.status = 'missing_md5' THEN 'manifest_missing_md5_field'
                WHEN m.status = 'md5_not_hex' THEN 'manifest_md5_not_hex'
                WHEN o.object_key IS NULL THEN 'object_read_error'
                WHEN o.md5 = m.md5 THEN '' ELSE 'checksum_mismatch' END AS reason,
           reason IN ('', 'checksum_mismatch') AS compared
    FROM {{resolved_requests}} r
    LEFT JOIN {{parsed_manifests}} m ON m.manifest_key = r.manifest_key
    LEFT JOIN {{object_md5}} o ON o.object_key = r.object_key
)
SELECT request_id, object_key, manifest_key, reason = '' AS checksum_valid,
       CASE compared WHEN true THEN found WHEN false THEN '' END AS computed_md5,
       CASE compared WHEN true THEN stated WHEN false THEN '' END AS expected_md5,
       CASE compared WHEN true THEN found_bytes WHEN false THEN 0 END AS size_bytes,
       copy_source, reason AS failure_reason,
       CASE WHEN reason IS NULL THEN 'fatal' WHEN reason = '' THEN 'extract' ELSE 'quarantine' END AS route
FROM judged JOIN {{copy_source}} USING (request_id, object_key)
