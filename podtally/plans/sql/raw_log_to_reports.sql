-- The lines of the four reports for the access log, with windows from 01:00 UTC.
-- uses: log_rows
WITH counted AS (
    SELECT episode_id, label, min(ts) AS first_ts
    FROM log_rows
    WHERE kept AND NOT bot
    GROUP BY ip_address, user_agent, episode_id, label, (ts - INTERVAL 1 HOUR)::DATE
    HAVING bool_or(audio)
)
SELECT report, label, count(*) AS downloads
FROM (
    SELECT 'count' AS report, '' AS label FROM counted
    UNION ALL SELECT 'hourly', strftime(first_ts, '%Y-%m-%dT%H:00:00+00:00') FROM counted
    UNION ALL SELECT 'episodes', episode_id FROM counted
    UNION ALL SELECT 'apps', label FROM counted
)
GROUP BY report, label
