-- The rejected rows of the access log, judged again with Unix times allowed.
-- uses: log_rows
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(started_at, '\d{1,10}(\.\d{1,9})?') THEN make_timestamp(
        (split_part(started_at, '.', 1) || rpad(split_part(started_at, '.', 2), 6, '0'))::BIGINT
    ) END AS unix_ts
    FROM log_rows
    WHERE NOT listed AND faults <> ''
), judged AS (
    SELECT *, unix_ts IS NOT NULL AND faults = 'timestamp' AS recovered FROM timed
)
SELECT
    request_id,
    if(unix_ts IS NULL, faults, regexp_replace(faults, 'timestamp,|,?timestamp$', '')) AS faults,
    if(recovered, encoded_ip, NULL) AS encoded_ip,
    if(recovered, user_agent, NULL) AS user_agent,
    if(recovered, http_method, NULL) AS http_method,
    if(recovered, replace(strftime(unix_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''), NULL)
        AS event_time,
    if(recovered, episode_id, NULL) AS episode_id,
    if(recovered, byte_range_start, NULL) AS byte_range_start,
    if(recovered, byte_range_end, NULL) AS byte_range_end,
    recovered AND audio AND NOT bot AND NOT EXISTS (
        SELECT 1
        FROM log_rows AS stored
        WHERE stored.kept AND stored.audio
            AND stored.encoded_ip = judged.encoded_ip
            AND stored.user_agent = judged.user_agent
            AND stored.episode_id = judged.episode_id
            AND stored.ts::DATE = judged.unix_ts::DATE
    ) AS adds_download
FROM judged
