-- Downloads by whole days since release.
-- uses: show_downloads
SELECT *, (sum(downloads) OVER (PARTITION BY episode_id ORDER BY age_days))::BIGINT AS cumulative
FROM (
    SELECT
        episode_id,
        floor((epoch_us(first_ts) - epoch_us(published_at)) / 86400e6)::INT AS age_days,
        show_id,
        count(*) AS downloads
    FROM show_downloads
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
