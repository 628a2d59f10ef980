-- Each download is opened by the first fetch at least 24 hours after the last opening.
-- uses: human_events
WITH RECURSIVE fetches AS (
    SELECT encoded_ip, user_agent, episode_id, ts FROM human_events WHERE audio
), openings AS (
    SELECT encoded_ip, user_agent, episode_id, min(ts) AS opened FROM fetches GROUP BY ALL
    UNION ALL
    SELECT encoded_ip, user_agent, episode_id, min(ts)
    FROM fetches
    JOIN openings USING (encoded_ip, user_agent, episode_id)
    WHERE ts >= opened + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT
    encoded_ip, user_agent, episode_id,
    replace(strftime(opened, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS opened_at,
    count(*) AS fetches
FROM openings
JOIN fetches USING (encoded_ip, user_agent, episode_id)
WHERE ts >= opened AND ts < opened + INTERVAL 24 HOUR
GROUP BY ALL
