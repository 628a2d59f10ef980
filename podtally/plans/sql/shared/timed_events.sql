-- The events with a readable time.
-- uses: instants
SELECT
    request_events.*,
    ts,
    ts::DATE AS event_day,
    epoch(date_trunc('second', ts))::BIGINT AS unix_time,
    regexp_matches(user_agent, 'okhttp|AppleCoreMedia') AS generic,
    lower(http_method) = 'get' AS is_get,
    is_get AND coalesce(
        (coalesce(byte_range_start, 0) = 0 AND coalesce(byte_range_end, 0) = 0)
            OR (byte_range_start <> byte_range_end AND byte_range_end <> 1),
        false
    ) AS audio
FROM request_events
JOIN instants ON text = event_time
