-- Each day's listeners, new listeners and listeners of the last seven days.
-- uses: downloads
SELECT
    download_day,
    count(*) AS downloads,
    count(DISTINCT (encoded_ip, user_agent)) AS listeners,
    count(DISTINCT (encoded_ip, user_agent)) FILTER (download_day = first_day) AS new_listeners,
    (
        SELECT count(DISTINCT (encoded_ip, user_agent))
        FROM downloads AS w
        WHERE w.download_day BETWEEN d.download_day - 6 AND d.download_day
    ) AS listeners_7d
FROM (
    SELECT *, min(download_day) OVER (PARTITION BY encoded_ip, user_agent) AS first_day
    FROM downloads
) AS d
GROUP BY download_day
