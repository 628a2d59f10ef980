-- The download records, and when each became known.
-- uses: downloads
SELECT
    id, encoded_ip, user_agent, event_time, episode_id, label AS app,
    replace(strftime(known_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS counted_at
FROM downloads
