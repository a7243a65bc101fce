SELECT ping_id, event_ts, p.intersection_id, i.intersection_id IS NOT NULL AS registered, i.region AS register_region,
       streets, control_type, lanes
FROM pings p LEFT JOIN intersections i ON i.intersection_id = p.intersection_id
