-- The download total for each whole-hour offset.
-- uses: human_events
WITH totals AS (
    SELECT
        hours,
        count(DISTINCT (encoded_ip, user_agent, episode_id, (ts - to_hours(hours))::DATE)) AS n
    FROM (SELECT *, unnest(range(24)) AS hours FROM human_events WHERE audio)
    GROUP BY hours
)
SELECT
    (hours * 3600)::INT AS offset_seconds,
    coalesce(n, 0) AS downloads,
    coalesce(n - (SELECT n FROM totals WHERE hours = 0), 0) AS difference
FROM range(24) AS offsets (hours)
LEFT JOIN totals USING (hours)
