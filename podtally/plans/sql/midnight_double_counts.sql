-- Downloads whose key also has one on the day before.
-- uses: downloads
SELECT
    download_day,
    count(*) AS downloads,
    count(stopped) AS also_day_before,
    count(*) FILTER (first_fetch <= stopped + INTERVAL 300 SECOND) AS carried_over
FROM downloads
LEFT JOIN (
    SELECT
        encoded_ip, user_agent, episode_id, download_day + 1 AS download_day, last_fetch AS stopped
    FROM downloads
) USING (encoded_ip, user_agent, episode_id, download_day)
GROUP BY download_day
