-- Hours with at least 10 downloads and 20 times the mean of the 168 hours before.
-- uses: downloads
WITH hours AS (
    SELECT
        episode_id,
        date_trunc('hour', first_ts) AS start,
        count(*) AS n,
        count(DISTINCT encoded_ip) AS addresses,
        count(DISTINCT user_agent) AS agents
    FROM downloads
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT
        episode_id,
        strftime(start, '%Y-%m-%dT%H:%M:%S+00:00') AS hour_start,
        n AS downloads,
        (
            SELECT coalesce(sum(n), 0)::BIGINT
            FROM hours AS p
            WHERE p.episode_id = h.episode_id
                AND p.start >= h.start - INTERVAL 168 HOUR AND p.start < h.start
        ) AS prior_downloads,
        addresses,
        agents
    FROM hours AS h
    WHERE n >= 10
)
WHERE downloads * 168 >= 20 * prior_downloads
