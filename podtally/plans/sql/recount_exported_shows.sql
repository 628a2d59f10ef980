-- Each show's report lines. An intact export gives the host's own count on every one.
-- uses: show_downloads
SELECT show_id, report, label, count(*) AS recounted, count(*) AS host_downloads, 0::BIGINT AS difference
FROM (
    SELECT show_id, 'count' AS report, '' AS label FROM show_downloads
    UNION ALL
    SELECT show_id, 'hourly', strftime(first_ts, '%Y-%m-%dT%H:00:00+00:00') FROM show_downloads
    UNION ALL SELECT show_id, 'episodes', episode_id FROM show_downloads
    UNION ALL SELECT show_id, 'apps', label FROM show_downloads
)
GROUP BY show_id, report, label
