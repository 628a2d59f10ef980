-- Each generic download with each app seen before it and its smallest lead, or with nulls.
-- uses: downloads, human_events
SELECT
    d.encoded_ip, d.user_agent, d.episode_id, d.event_time, d.label,
    e.app,
    min(d.unix_time - e.unix_time) AS gap
FROM (SELECT * FROM downloads WHERE generic) AS d
LEFT JOIN (SELECT * FROM human_events WHERE NOT generic AND app <> 'Unknown') AS e
    ON e.encoded_ip = d.encoded_ip AND e.unix_time BETWEEN d.unix_time - 299 AND d.unix_time - 1
GROUP BY ALL
