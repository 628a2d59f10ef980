-- The downloads by UTC day.
-- uses: human_events
SELECT
    md5(encoded_ip || '^' || user_agent || '^' || episode_id) AS id,
    encoded_ip, user_agent, episode_id, app, device, os, label, generic,
    event_day AS download_day,
    min(ts) AS first_ts,
    replace(strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
    min(unix_time) AS unix_time,
    min(ts) FILTER (audio) AS first_fetch,
    max(ts) FILTER (audio) AS last_fetch,
    min(delivered_at) FILTER (audio) AS known_at,
    count(DISTINCT hour(ts)) FILTER (audio) AS fetch_hours
FROM human_events
GROUP BY encoded_ip, user_agent, episode_id, app, device, os, label, generic, event_day
HAVING bool_or(audio)
