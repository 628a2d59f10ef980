-- Listed requests by owner.
-- uses: log_rows
SELECT
    owner_name,
    count(*) AS requests,
    count(DISTINCT ip_address) AS addresses,
    count(*) FILTER (NOT bot) AS non_bot_requests
FROM log_rows
WHERE listed
GROUP BY owner_name
