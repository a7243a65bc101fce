WITH latest AS (
    SELECT secret_id, version_id AS current_version, ts AS current_since, NOT flagged AS current_tested,
           count(*) OVER (PARTITION BY secret_id) AS promoted
    FROM {{promotions}} JOIN {{rotation_order_audit}} USING (secret_id, version_id)
    QUALIFY row_number() OVER (PARTITION BY secret_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT secret_id, current_version, current_since, current_tested,
       count(DISTINCT version_id) - coalesce(max(promoted), 0) AS pending_versions, max(ts) AS last_event_at
FROM rotation_log LEFT JOIN latest USING (secret_id) GROUP BY ALL
