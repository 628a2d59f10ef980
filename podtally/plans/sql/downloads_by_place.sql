-- Downloads by the place of their earliest request.
-- uses: log_rows
SELECT
    coalesce(nullif(upper(country), ''), 'Unknown') AS country,
    coalesce(nullif(lower(region_code), ''), 'Unknown') AS region_code,
    count(*) AS downloads,
    count(DISTINCT (ip_address, user_agent)) AS listeners
FROM (
    SELECT
        ip_address,
        user_agent,
        first(country ORDER BY ts, request_id) AS country,
        first(region_code ORDER BY ts, request_id) AS region_code
    FROM log_rows
    WHERE kept AND NOT bot
    GROUP BY ip_address, user_agent, episode_id, ts::DATE
    HAVING bool_or(audio)
)
GROUP BY 1, 2
