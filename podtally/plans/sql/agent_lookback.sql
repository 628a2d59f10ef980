-- Each event with the informative events of other agents in the 299 seconds before it.
-- uses: timed_events
WITH lists AS (
    SELECT
        e.*,
        list(
            {'user_agent': o.user_agent, 'unix_time': o.unix_time}
            ORDER BY o.unix_time DESC, o.user_agent DESC
        ) AS entries
    FROM (SELECT DISTINCT encoded_ip, user_agent, unix_time FROM timed_events) AS e
    JOIN timed_events AS o
        ON o.encoded_ip = e.encoded_ip AND o.unix_time BETWEEN e.unix_time - 299 AND e.unix_time - 1
    WHERE NOT o.generic AND o.user_agent <> e.user_agent
    GROUP BY ALL
)
SELECT
    encoded_ip, user_agent, http_method, event_time, episode_id, byte_range_start, byte_range_end,
    coalesce(entries, []) AS ip_user_agents
FROM timed_events
LEFT JOIN lists USING (encoded_ip, user_agent, unix_time)
