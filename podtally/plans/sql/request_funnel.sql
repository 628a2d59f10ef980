-- Each episode's requests by the first rule that removes them.
-- uses: log_rows
SELECT
    episode_id,
    count(*) AS requests,
    count(*) FILTER (listed) AS datacenter,
    count(*) FILTER (NOT listed AND NOT kept) AS faulty,
    count(*) FILTER (kept AND l.bot) AS bot,
    count(*) FILTER (kept AND NOT l.bot AND NOT is_get) AS not_get,
    count(*) FILTER (kept AND NOT l.bot AND is_get AND NOT audio) AS no_audio,
    count(download) - count(DISTINCT download) AS repeats,
    count(DISTINCT download) AS downloads
FROM (
    SELECT *, if(kept AND NOT bot AND audio, (ip_address, user_agent, ts::DATE), NULL) AS download
    FROM log_rows
) AS l
GROUP BY episode_id
