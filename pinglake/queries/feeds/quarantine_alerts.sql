SELECT object_key, 'warning' AS severity, 'quarantine' AS failure_mode, 'Incident ingest quarantined' AS subject,
       printf('File s3://%s/%s quarantined. Reason: %s. Expected MD5 %s, computed %s.',
              bucket, object_key, failure_reason, expected_md5, computed_md5) AS message,
       'incident-ingest' AS pipeline
FROM {{feed_verdicts}} WHERE route = 'quarantine'
