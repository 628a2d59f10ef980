-- The requests that each rule matches, decides and loses.
-- uses: players
WITH traffic AS (
    SELECT user_agent, rule_no AS decider, bot AS is_bot, count(*) AS requests
    FROM request_events
    JOIN players USING (user_agent)
    GROUP BY ALL
), matches AS (
    SELECT DISTINCT rule_no, traffic.*
    FROM traffic
    JOIN (SELECT rule_no, unnest(user_agents) AS pattern FROM agent_rules)
        ON regexp_matches(user_agent, pattern)
)
SELECT
    rule_no,
    coalesce(sum(requests), 0)::BIGINT AS matched_requests,
    coalesce(sum(requests) FILTER (decider = rule_no), 0)::BIGINT AS decided_requests,
    coalesce(sum(requests) FILTER (bot AND NOT is_bot), 0)::BIGINT AS escaped_requests,
    min(decider) FILTER (decider <> rule_no) AS lost_to,
    if(matched_requests = 0, 'unused', if(decided_requests = 0, 'shadowed', 'active')) AS status
FROM agent_rules
LEFT JOIN matches USING (rule_no)
GROUP BY rule_no
