-- Every row of the access log, cleaned and judged.
-- uses: instants, listed_addresses, players
SELECT
    *,
    concat_ws(
        ',',
        if(coalesce(ip_address, '') = '', 'ip', NULL),
        if(ts IS NULL, 'timestamp', NULL),
        if(start_cell <> '' AND byte_range_start IS NULL, 'byte_range_start', NULL),
        if(end_cell <> '' AND byte_range_end IS NULL, 'byte_range_end', NULL)
    ) AS faults,
    NOT listed AND faults = '' AS kept,
    lower(http_method) = 'get' AS is_get,
    is_get AND coalesce(
        (coalesce(byte_range_start, 0) = 0 AND coalesce(byte_range_end, 0) = 0)
            OR (byte_range_start <> byte_range_end AND byte_range_end <> 1),
        false
    ) AS audio
FROM (
    SELECT
        request_id, ip_address, started_at, ts, owner_name,
        owner_name IS NOT NULL AS listed,
        md5(ip_address || '|salt') AS encoded_ip,
        replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
        regexp_replace(coalesce(l.user_agent, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS user_agent,
        regexp_replace(coalesce(l.http_method, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS http_method,
        regexp_replace(coalesce(l.enclosure_url, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS episode_id,
        regexp_replace(coalesce(l.country, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS country,
        regexp_replace(coalesce(l.region_code, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS region_code,
        l.byte_range_start AS start_cell,
        l.byte_range_end AS end_cell,
        try_cast(regexp_extract(start_cell, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)
            AS byte_range_start,
        try_cast(regexp_extract(end_cell, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)
            AS byte_range_end
    FROM access_log AS l
    LEFT JOIN instants ON text = started_at
    LEFT JOIN listed_addresses ON address = ip_address
)
JOIN players USING (user_agent)
