-- Each agent's player and requests.
-- uses: players
SELECT user_agent, rule_no, app, device, os, bot, label, count(*) AS requests
FROM request_events
JOIN players USING (user_agent)
GROUP BY ALL
