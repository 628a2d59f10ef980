-- A span starts at a range that no other range leads into, and runs up to the next such start.
-- uses: usable_ranges
WITH starts AS (
    SELECT DISTINCT low AS start
    FROM usable_ranges AS r
    WHERE NOT EXISTS (SELECT 1 FROM usable_ranges AS o WHERE r.low - 1 BETWEEN o.low AND o.high)
), spans AS (
    SELECT start AS low, max(high) AS high, count(*) AS source_rows
    FROM usable_ranges AS r
    ASOF JOIN starts ON r.low >= start
    GROUP BY start
)
SELECT
    concat_ws('.', low >> 24, (low >> 16) & 255, (low >> 8) & 255, low & 255) AS first_address,
    concat_ws('.', high >> 24, (high >> 16) & 255, (high >> 8) & 255, high & 255) AS last_address,
    high - low + 1 AS addresses,
    source_rows
FROM spans
