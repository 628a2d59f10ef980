-- The download records from the events delivered within a day after their own day's end.
-- uses: human_events
SELECT
    md5(encoded_ip || '^' || user_agent || '^' || episode_id) AS id,
    encoded_ip,
    user_agent,
    replace(strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
    episode_id,
    label AS app
FROM human_events
WHERE delivered_at < event_day + 2
GROUP BY encoded_ip, user_agent, episode_id, label, event_day
HAVING bool_or(audio)
