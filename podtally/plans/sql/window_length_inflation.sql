-- Each show's downloads for four window lengths.
-- uses: human_events
SELECT
    *,
    downloads / max(if(window_seconds = 86400, downloads, NULL)) OVER (PARTITION BY show_id)
        AS inflation
FROM (
    SELECT
        show_id,
        window_seconds,
        count(DISTINCT (encoded_ip, user_agent, episode_id, floor(unix_time / window_seconds)))
            AS downloads
    FROM (SELECT *, unnest([300, 3600, 21600, 86400]) AS window_seconds FROM human_events)
    JOIN episode_catalog USING (episode_id)
    WHERE audio
    GROUP BY ALL
)
