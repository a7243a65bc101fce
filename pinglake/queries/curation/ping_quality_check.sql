WITH checked AS (
    SELECT agency, count(*) OVER (PARTITION BY agency) AS agency_rows, list_distinct([
        CASE WHEN event_ts IS NULL THEN 'no_time' END,
        CASE WHEN event_ts NOT BETWEEN received_at - INTERVAL 720 HOUR AND received_at THEN 'bad_clock' END,
        CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN 'no_position' WHEN NOT located THEN 'out_of_range' END,
        CASE WHEN p.lat = 0 AND p.lon = 0 THEN 'zero_position' END,
        CASE WHEN coalesce(p.intersection_id, '') = '' THEN 'no_intersection'
             WHEN i.intersection_id IS NULL THEN 'unknown_intersection' END,
        CASE WHEN coalesce(p.region, '') = '' THEN 'no_region' WHEN p.region != i.region THEN 'wrong_region' END
    ]) AS faults
    FROM {{decimal_pings}} p LEFT JOIN intersections i ON i.intersection_id = p.intersection_id
)
SELECT agency, fault, count(*) AS ping_count, count(*) / max(agency_rows) AS share
FROM (SELECT *, unnest(CASE WHEN len(faults) = 0 THEN ['clean'] ELSE faults END) AS fault FROM checked)
GROUP BY agency, fault
