-- Each day's downloads from the events delivered before its end, and the number of the others.
-- uses: timed_events, players
SELECT
    event_day,
    count(DISTINCT (encoded_ip, user_agent, episode_id)) FILTER (audio AND NOT bot AND NOT late)
        AS downloads,
    count(*) FILTER (late) AS late_events
FROM (SELECT *, delivered_at >= event_day + 1 AS late FROM timed_events)
JOIN players USING (user_agent)
GROUP BY event_day
