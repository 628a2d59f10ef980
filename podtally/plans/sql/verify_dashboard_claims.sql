-- Each show's standing claim for a day beside its downloads.
-- uses: show_downloads
SELECT
    show_id,
    download_day,
    coalesce(n, 0) AS counted,
    claimed,
    claimed - counted AS difference,
    CASE sign(difference)
        WHEN 0 THEN 'match' WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'unclaimed'
    END AS verdict
FROM (SELECT show_id, download_day, count(*) AS n FROM show_downloads GROUP BY ALL)
FULL JOIN (
    SELECT show_id, claim_day AS download_day, claimed_downloads AS claimed
    FROM dashboard_claims
    QUALIFY 1 = row_number()
        OVER (PARTITION BY show_id, claim_day ORDER BY reported_at DESC, claim_id DESC)
) USING (show_id, download_day)
