-- Each agent's player by agent_rules_next. Only the first rule outranks the one for blanks.
-- uses: agents
SELECT *, if(app = 'Unknown', device || '.' || os, app) AS label
FROM (
    SELECT
        user_agent,
        rule_no,
        coalesce(app, 'Unknown') AS app,
        coalesce(device, 'Unknown') AS device,
        coalesce(os, 'Unknown') AS os,
        coalesce(bot, blank AND rule_no IS NULL) AS bot
    FROM (
        SELECT
            user_agent,
            regexp_full_match(user_agent, '[\s\v]*') AS blank,
            min(rule_no) AS first_match
        FROM agents
        LEFT JOIN (SELECT rule_no, unnest(user_agents) AS pattern FROM agent_rules_next)
            ON regexp_matches(user_agent, pattern)
        GROUP BY user_agent
    )
    LEFT JOIN (SELECT *, rule_no = min(rule_no) OVER () AS is_first FROM agent_rules_next)
        ON rule_no = first_match AND (is_first OR NOT blank)
)
