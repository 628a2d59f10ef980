-- Unlisted /24 blocks with mostly bot requests.
-- uses: log_rows, address_numbers
SELECT
    regexp_replace(ip_address, '\d+$', '0/24') AS address_block,
    count(DISTINCT ip_address) AS addresses,
    count(*) AS requests,
    count(*) FILTER (bot) AS bot_requests
FROM log_rows
JOIN address_numbers ON address = ip_address
WHERE NOT listed
GROUP BY address_block
HAVING addresses >= 2 AND bot_requests * 2 > requests
