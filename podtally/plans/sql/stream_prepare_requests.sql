-- Each kept request of the access log once.
-- uses: log_rows
SELECT DISTINCT
    request_id,
    encoded_ip, user_agent, http_method, event_time, episode_id, byte_range_start, byte_range_end
FROM log_rows
WHERE kept
