-- The distinct events with a readable time.
-- uses: timed_events
SELECT
    encoded_ip, user_agent, http_method,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
    episode_id, byte_range_start, byte_range_end, event_day,
    count(*) AS copies,
    replace(strftime(min(delivered_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS first_delivered
FROM timed_events
GROUP BY ALL
