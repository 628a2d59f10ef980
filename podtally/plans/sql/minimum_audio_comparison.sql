-- A download's range ends cut the file into stretches, and it covers those that lie in a range.
-- uses: human_events
WITH ranges AS (
    SELECT
        (encoded_ip, user_agent, episode_id, event_day) AS download,
        episode_id, file_bytes, duration_seconds,
        coalesce(byte_range_start, 0) = 0 AND coalesce(byte_range_end, 0) = 0 AS whole,
        if(whole, 0, greatest(least(byte_range_start, byte_range_end), 0)) AS start,
        least(if(whole, NULL, greatest(byte_range_start, byte_range_end)::BIGINT + 1), file_bytes)
            AS stop
    FROM human_events
    JOIN episode_catalog USING (episode_id)
    WHERE audio
), stretches AS (
    SELECT download, cut, lead(cut) OVER (PARTITION BY download ORDER BY cut) - cut AS bytes
    FROM (SELECT DISTINCT download, unnest([start, stop]) AS cut FROM ranges)
), coverage AS (
    SELECT download, sum(bytes) AS covered
    FROM stretches AS s
    SEMI JOIN ranges AS r ON r.download = s.download AND start <= cut AND cut < stop
    GROUP BY download
)
SELECT
    episode_id,
    count(*) AS downloads,
    if(
        known,
        count(*) FILTER (covered = file_bytes OR covered * duration_seconds >= 60 * file_bytes),
        NULL
    ) AS one_minute,
    if(known, count(*) FILTER (covered = file_bytes), NULL) AS complete,
    if(known, coalesce(sum(covered), 0), NULL)::BIGINT AS covered_bytes
FROM (
    SELECT DISTINCT
        download, episode_id, file_bytes, duration_seconds,
        file_bytes > 0 AND duration_seconds > 0 AS known
    FROM ranges
)
LEFT JOIN coverage USING (download)
GROUP BY episode_id, known
