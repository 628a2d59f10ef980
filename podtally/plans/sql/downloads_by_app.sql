-- Downloads by label.
-- uses: downloads
SELECT label AS app, count(*) AS downloads FROM downloads GROUP BY label
