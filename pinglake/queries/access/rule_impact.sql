WITH matches AS MATERIALIZED {{access_rule_matches}}, trials AS (
    -- 'Deny' sorts after 'Allow', so the greatest effect is the verdict.
    SELECT event_id, m.sid, max(other.effect) AS verdict, max(other.effect) FILTER (other.sid != m.sid) AS verdict_without
    FROM matches m JOIN matches other USING (event_id) GROUP BY event_id, m.sid
)
SELECT sid, effect, count(event_id) AS matched_calls,
       count(*) FILTER (verdict IS DISTINCT FROM verdict_without) AS decisive_calls,
       count(*) FILTER (verdict = 'Deny' AND verdict_without = 'Allow') AS opened_calls, max(ts) AS last_matched_at
FROM policy_rules LEFT JOIN (trials JOIN {{named_calls}} USING (event_id)) USING (sid)
GROUP BY sid, effect
