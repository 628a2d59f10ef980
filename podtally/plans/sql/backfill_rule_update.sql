-- Downloads by day and label, by the list that is in force on the day.
-- uses: timed_events, players, next_players
SELECT event_day AS download_day, label AS app, rule_list, count(*) AS downloads
FROM (
    SELECT DISTINCT
        encoded_ip, user_agent, episode_id, event_day,
        if(event_day < DATE '2024-03-01', 'current', 'next') AS rule_list
    FROM timed_events
    WHERE audio
)
JOIN (
    SELECT *, 'current' AS rule_list FROM players UNION ALL SELECT *, 'next' FROM next_players
) USING (user_agent, rule_list)
WHERE NOT bot
GROUP BY ALL
