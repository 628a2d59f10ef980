-- The number of downloads, if there are any.
-- uses: downloads
SELECT count(*) AS downloads FROM downloads HAVING count(*) > 0
