-- Each generic download's nearest candidate app.
-- uses: candidates
SELECT
    encoded_ip, user_agent, episode_id, event_time,
    first(app ORDER BY gap, app) AS attributed_app,
    min(gap)::INT AS gap_seconds,
    count(app)::INT AS candidate_apps
FROM candidates
GROUP BY ALL
