-- Downloads by address, agent and id.
-- uses: downloads
SELECT attribute, attribute_value, count(*) AS downloads
FROM (
    SELECT 'encoded_ip' AS attribute, encoded_ip AS attribute_value FROM downloads
    UNION ALL SELECT 'user_agent', user_agent FROM downloads
    UNION ALL SELECT 'id', id FROM downloads
)
GROUP BY attribute, attribute_value
