-- Each day's first ten places, and their places on the day before.
-- uses: downloads
WITH places AS (
    SELECT
        download_day,
        (row_number() OVER (PARTITION BY download_day ORDER BY count(*) DESC, episode_id))::INT
            AS place,
        episode_id,
        count(*) AS downloads
    FROM downloads
    GROUP BY download_day, episode_id
)
SELECT p.*, earlier.place AS previous_place
FROM places AS p
LEFT JOIN places AS earlier
    ON earlier.episode_id = p.episode_id AND earlier.download_day = p.download_day - 1
WHERE p.place <= 10
