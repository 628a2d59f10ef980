-- The groups without an audio fetch.
-- uses: human_events
SELECT
    encoded_ip, user_agent, episode_id,
    event_day AS request_day,
    CASE
        WHEN NOT bool_or(is_get) THEN 'no_get'
        WHEN bool_and(byte_range_end IS NOT DISTINCT FROM 1) FILTER (is_get) THEN 'probe_only'
        ELSE 'no_bytes'
    END AS reason,
    count(*) AS requests,
    count(*) FILTER (is_get) AS gets,
    replace(strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS first_time
FROM human_events
GROUP BY encoded_ip, user_agent, episode_id, event_day
HAVING NOT bool_or(audio)
