-- Each version's first finishSecret event.
SELECT secret_id, version_id, ts, event_id FROM rotation_log WHERE step = 'finishSecret'
QUALIFY row_number() OVER (PARTITION BY secret_id, version_id ORDER BY ts, event_id) = 1
