-- The lines of the four reports.
-- uses: downloads
SELECT report, label, count(*) AS downloads
FROM (
    SELECT 'count' AS report, '' AS label FROM downloads
    UNION ALL SELECT 'hourly', strftime(first_ts, '%Y-%m-%dT%H:00:00+00:00') FROM downloads
    UNION ALL SELECT 'episodes', episode_id FROM downloads
    UNION ALL SELECT 'apps', label FROM downloads
)
GROUP BY report, label
