-- Downloads by episode.
-- uses: downloads
SELECT episode_id, count(*) AS downloads FROM downloads GROUP BY episode_id
