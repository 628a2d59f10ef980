-- Daily counts of the events whose download id starts with 0.
-- uses: timed_events, players
SELECT
    event_day,
    count(*) AS sampled_events,
    count(DISTINCT (encoded_ip, user_agent, episode_id)) FILTER (audio AND NOT bot)
        AS sampled_downloads,
    16 * sampled_downloads AS downloads_estimate
FROM timed_events
JOIN players USING (user_agent)
WHERE md5(encoded_ip || '^' || user_agent || '^' || episode_id) LIKE '0%'
GROUP BY event_day
