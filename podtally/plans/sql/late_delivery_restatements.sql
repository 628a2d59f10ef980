-- Each day's downloads by when they became known.
-- uses: downloads
SELECT
    download_day,
    count(*) FILTER (known_at < download_day + INTERVAL 24 HOUR) AS at_close,
    count(*) FILTER (known_at < download_day + INTERVAL 25 HOUR) AS after_hour,
    count(*) FILTER (known_at < download_day + INTERVAL 48 HOUR) AS after_day,
    count(*) AS downloads,
    replace(strftime(max(known_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS settled_at
FROM downloads
GROUP BY download_day
