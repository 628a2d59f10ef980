-- Downloads per window and hour, with windows from 00:30 UTC.
-- uses: human_events
SELECT
    strftime(window_day, '%Y-%m-%dT00:30:00+00:00') AS window_start,
    strftime(first_ts, '%Y-%m-%dT%H:00:00+00:00') AS hour_start,
    count(*) AS downloads
FROM (
    SELECT (ts - INTERVAL 30 MINUTE)::DATE AS window_day, min(ts) AS first_ts
    FROM human_events
    GROUP BY encoded_ip, user_agent, episode_id, window_day
    HAVING bool_or(audio)
)
GROUP BY ALL
