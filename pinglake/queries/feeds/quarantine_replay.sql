SELECT v.object_key, (epoch_us(m.modified_at) - epoch_us(v.requested_at)) / 1e6 AS manifest_delay_s,
       CASE route WHEN 'extract' THEN 'released' WHEN 'fatal' THEN 'failed' ELSE 'still_quarantined' END AS status,
       failure_reason
FROM {{feed_verdicts}} v
JOIN landing_objects a ON a.object_key = v.object_key
JOIN landing_objects m ON m.object_key = v.manifest_key AND m.modified_at > v.requested_at
