-- Each generic sighting with the newest informative one in the 299 seconds before it.
-- uses: timed_events
SELECT
    e.encoded_ip, e.user_agent, e.unix_time,
    first(o.user_agent ORDER BY o.unix_time DESC, o.user_agent DESC) AS earlier_agent,
    max(o.unix_time) AS earlier_time,
    count(DISTINCT o.user_agent) AS other_agents
FROM timed_events AS e
JOIN timed_events AS o
    ON o.encoded_ip = e.encoded_ip AND o.unix_time BETWEEN e.unix_time - 299 AND e.unix_time - 1
WHERE e.generic AND NOT o.generic
GROUP BY ALL
