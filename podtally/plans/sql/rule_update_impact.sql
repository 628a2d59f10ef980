-- Downloads, bots' included, by their player under both lists.
-- uses: timed_events, players, next_players
SELECT
    o.label AS old_label,
    o.bot AS old_bot,
    n.label AS new_label,
    n.bot AS new_bot,
    count(*) AS downloads,
    count(DISTINCT user_agent) AS agents
FROM (SELECT DISTINCT encoded_ip, user_agent, episode_id, event_day FROM timed_events WHERE audio)
JOIN players AS o USING (user_agent)
JOIN next_players AS n USING (user_agent)
GROUP BY ALL
