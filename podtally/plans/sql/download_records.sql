-- The download records by UTC day.
-- uses: downloads
SELECT id, encoded_ip, user_agent, event_time, episode_id, label AS app FROM downloads
