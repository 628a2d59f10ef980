-- Downloads per hour.
-- uses: downloads
SELECT strftime(first_ts, '%Y-%m-%dT%H:00:00+00:00') AS hour_start, count(*) AS downloads
FROM downloads
GROUP BY hour_start
