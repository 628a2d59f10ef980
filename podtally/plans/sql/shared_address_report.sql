-- Addresses whose downloads have at least five agents.
-- uses: downloads
SELECT
    encoded_ip,
    count(DISTINCT user_agent) AS agents,
    count(*) AS downloads,
    max(day_downloads) AS peak_day_downloads,
    sum(fetch_hours)::BIGINT AS hourly_rule_downloads,
    count(*) / (SELECT count(*) FROM downloads) AS download_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY encoded_ip, download_day) AS day_downloads FROM downloads
)
GROUP BY encoded_ip
HAVING agents >= 5
