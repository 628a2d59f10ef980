-- The download records for windows from 01:00 UTC.
-- uses: human_events
SELECT
    md5(encoded_ip || '^' || user_agent || '^' || episode_id) AS id,
    encoded_ip,
    user_agent,
    replace(strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
    episode_id,
    label AS app,
    strftime(ts - INTERVAL 1 HOUR, '%Y-%m-%dT01:00:00+00:00') AS window_start
FROM human_events
GROUP BY encoded_ip, user_agent, episode_id, label, window_start
HAVING bool_or(audio)
