-- Addresses that reach each other through agents seen at two or three addresses.
-- uses: downloads
WITH RECURSIVE rare AS (
    SELECT *
    FROM (SELECT DISTINCT user_agent, encoded_ip FROM downloads)
    QUALIFY count(*) OVER (PARTITION BY user_agent) IN (2, 3)
), links AS (
    SELECT x.encoded_ip AS a, y.encoded_ip AS b FROM rare AS x JOIN rare AS y USING (user_agent)
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), members AS (
    SELECT a AS encoded_ip, min(b) AS group_id FROM reach GROUP BY a
)
SELECT encoded_ip, totals.*
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT encoded_ip) AS group_size,
        count(*) AS group_downloads,
        count(DISTINCT (user_agent, episode_id, download_day)) AS merged_downloads
    FROM downloads
    JOIN members USING (encoded_ip)
    GROUP BY group_id
) AS totals USING (group_id)
