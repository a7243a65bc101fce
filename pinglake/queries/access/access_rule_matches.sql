WITH rules AS (
    SELECT * REPLACE ([replace(regexp_escape(p), '\*', '.*') FOR p IN principals] AS principals,
                      [replace(regexp_escape(p), '\*', '.*') FOR p IN actions] AS actions,
                      [replace(regexp_escape(p), '\*', '.*') FOR p IN resources] AS resources)
    FROM policy_rules
), covered AS (
    SELECT event_id, names, context, sid, policy, effect, conditions
    FROM {{named_calls}}
    JOIN (SELECT * FROM (SELECT DISTINCT action FROM access_log)
          JOIN rules ON list_contains([regexp_full_match(action, p, 's') FOR p IN actions], true) != negate_actions)
         USING (action)
    WHERE list_contains([regexp_full_match(coalesce(resource, ''), p, 's') FOR p IN resources], true)
      AND list_contains([regexp_full_match(names[1], p, 's') OR regexp_full_match(names[2], p, 's') FOR p IN principals], true)
), clauses AS (
    SELECT event_id, sid, c.vals, regexp_replace(c.op, 'IfExists$', '') AS op, ends_with(c.op, 'IfExists') AS optional,
           CASE WHEN c.key = 'principal' THEN names ELSE [context[c.key]] END AS actuals
    FROM (SELECT *, unnest(conditions) AS c FROM covered)
), tested AS (
    SELECT *, list_contains(flatten([[
        CASE WHEN op LIKE 'Arn%' THEN regexp_full_match(a, replace(regexp_escape(v), '\*', '.*'), 's')
             WHEN op = 'NumericLessThan' THEN try_cast(a AS DECIMAL(38, 9)) < try_cast(v AS DECIMAL(38, 9))
             WHEN op = 'NumericGreaterThan' THEN try_cast(a AS DECIMAL(38, 9)) > try_cast(v AS DECIMAL(38, 9))
             ELSE a = v END
    FOR v IN vals] FOR a IN actuals]), true) AS found
    FROM clauses
), failed AS (
    SELECT event_id, sid FROM tested
    WHERE NOT CASE WHEN op IN ('StringNotEquals', 'ArnNotLike') THEN NOT found
                   WHEN op IN ('Bool', 'StringEquals', 'ArnLike', 'NumericLessThan', 'NumericGreaterThan')
                        THEN found OR optional AND actuals[1] IS NULL
                   ELSE false END
)
SELECT event_id, sid, policy, effect FROM covered ANTI JOIN failed USING (event_id, sid)
