-- Each generic agent's app shares after ten steps of expectation-maximisation.
-- uses: candidates
WITH RECURSIVE options AS (
    SELECT
        *,
        count(DISTINCT (encoded_ip, episode_id, event_time)) OVER (PARTITION BY user_agent) AS total
    FROM candidates
    WHERE app IS NOT NULL
), shares AS (
    SELECT user_agent, app, count(*) AS candidate_downloads, 1::DOUBLE AS app_share, 0 AS step
    FROM options
    GROUP BY user_agent, app
    UNION ALL
    SELECT user_agent, app, count(*), sum(unit) / max(total), step + 1
    FROM (
        SELECT
            *,
            app_share / sum(app_share)
                OVER (PARTITION BY encoded_ip, user_agent, episode_id, event_time) AS unit
        FROM options
        JOIN shares USING (user_agent, app)
        WHERE step < 10
    )
    GROUP BY user_agent, app, step
)
SELECT user_agent, app, candidate_downloads, app_share FROM shares WHERE step = 10
