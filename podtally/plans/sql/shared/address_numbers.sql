-- Every valid IPv4 address of the access log and the datacenter list, as a number.
SELECT address, ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] AS number
FROM (
    SELECT address, try_cast(string_split(address, '.') AS UTINYINT[])::BIGINT[] AS parts
    FROM (
        SELECT ip_address AS address FROM access_log
        UNION
        SELECT unnest([range_start, range_end]) FROM datacenter_ranges
    )
    WHERE regexp_full_match(address, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
)
WHERE number IS NOT NULL
