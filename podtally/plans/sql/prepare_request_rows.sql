-- The kept rows of the access log as events.
-- uses: log_rows
SELECT
    encoded_ip, user_agent, http_method, event_time, episode_id, byte_range_start, byte_range_end
FROM log_rows
WHERE kept
