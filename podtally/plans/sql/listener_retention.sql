-- Each show's listeners by their first week and the weeks since.
-- uses: show_downloads
SELECT
    *,
    max(if(weeks_later = 0, listeners, 0)) OVER (PARTITION BY show_id, cohort_week) AS cohort_size
FROM (
    SELECT
        show_id,
        cohort_week,
        ((week - cohort_week) // 7)::INT AS weeks_later,
        count(DISTINCT (encoded_ip, user_agent)) AS listeners
    FROM (
        SELECT *, min(week) OVER (PARTITION BY show_id, encoded_ip, user_agent) AS cohort_week
        FROM (SELECT *, date_trunc('week', download_day)::DATE AS week FROM show_downloads)
    )
    GROUP BY ALL
)
