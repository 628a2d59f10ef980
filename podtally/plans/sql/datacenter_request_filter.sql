-- The rows of the access log from unlisted addresses.
-- uses: listed_addresses
SELECT request_id, ip_address, user_agent, started_at, enclosure_url
FROM access_log
ANTI JOIN listed_addresses ON address = ip_address
