-- Generic downloads by their number of candidate apps, for four look-back lengths.
-- uses: candidates
SELECT
    label,
    lookback_seconds,
    count(*) FILTER (apps = 0) AS unexplained,
    count(*) FILTER (apps = 1) AS clear,
    count(*) FILTER (apps > 1) AS ambiguous
FROM (
    SELECT label, lookback_seconds, count(*) FILTER (gap < lookback_seconds) AS apps
    FROM (SELECT *, unnest([10, 30, 60, 300]) AS lookback_seconds FROM candidates)
    GROUP BY encoded_ip, user_agent, episode_id, event_time, label, lookback_seconds
)
GROUP BY ALL
