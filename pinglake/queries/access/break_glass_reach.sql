WITH RECURSIVE edges AS (
    SELECT DISTINCT names[2] AS src, resource AS dst FROM {{named_calls}}
    WHERE action = 'sts:AssumeRole' AND succeeded AND principal_arn IS NOT NULL
      AND NOT ends_with(names[2], ':role/EmergencyReader')
), paths AS (
    SELECT src, dst AS target, [src] AS passed FROM edges WHERE ends_with(dst, ':role/EmergencyReader')
    UNION ALL
    SELECT e.src, target, list_append(passed, e.src)
    FROM paths p JOIN edges e ON e.dst = p.src WHERE NOT list_contains(passed, e.src)
)
SELECT src AS identity_arn, min(len(passed))::INT AS hops, first(target ORDER BY len(passed), target) AS target_role
FROM paths GROUP BY src
