-- The non-bot agents without app and system.
-- uses: players, downloads
SELECT
    user_agent,
    rule_no IS NOT NULL AS has_rule,
    count(*) AS requests,
    100::DOUBLE * count(*) / (SELECT count(*) FROM request_events) AS traffic_percent,
    count(DISTINCT encoded_ip) AS addresses,
    (SELECT count(*) FROM downloads AS d WHERE d.user_agent = e.user_agent) AS downloads
FROM request_events AS e
JOIN players USING (user_agent)
WHERE NOT bot AND app = 'Unknown' AND os = 'Unknown'
GROUP BY user_agent, rule_no
