-- The events of all but bots, with their player.
-- uses: players
SELECT
    encoded_ip, user_agent, http_method, event_time, episode_id, byte_range_start, byte_range_end,
    app, device, os
FROM request_events
JOIN players USING (user_agent)
WHERE NOT bot
