-- The five shows that share the most listeners with each show.
-- uses: show_downloads
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS size
    FROM (SELECT DISTINCT show_id, encoded_ip, user_agent FROM show_downloads)
)
SELECT
    a.show_id,
    (row_number() OVER (PARTITION BY a.show_id ORDER BY count(*) DESC, b.show_id))::INT AS place,
    b.show_id AS other_show_id,
    count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b USING (encoded_ip, user_agent)
WHERE a.show_id <> b.show_id
GROUP BY a.show_id, b.show_id, a.size, b.size
QUALIFY place <= 5
