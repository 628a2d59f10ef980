-- One row per pattern, with the built-in one after those of the first rule.
SELECT
    (row_number() OVER (ORDER BY rank, position NULLS LAST))::INT AS try_order,
    rule_no,
    pattern,
    coalesce(app, 'Unknown') AS app,
    coalesce(device, 'Unknown') AS device,
    coalesce(os, 'Unknown') AS os,
    coalesce(bot, false) AS bot
FROM (
    SELECT
        *,
        rule_no AS rank,
        unnest(user_agents) AS pattern,
        generate_subscripts(user_agents, 1) AS position
    FROM agent_rules
    UNION ALL BY NAME
    SELECT min(rule_no) AS rank, '^(|\s+)$' AS pattern, true AS bot FROM agent_rules
)
WHERE pattern IS NOT NULL
