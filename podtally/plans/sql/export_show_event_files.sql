-- The events of catalogued episodes, with their show.
SELECT
    show_id,
    encoded_ip, user_agent, http_method, event_time, episode_id, byte_range_start, byte_range_end
FROM request_events
JOIN episode_catalog USING (episode_id)
