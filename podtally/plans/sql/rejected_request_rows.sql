-- The faulty rows from unlisted addresses.
-- uses: log_rows
SELECT request_id, faults, started_at, start_cell AS byte_range_start, end_cell AS byte_range_end
FROM log_rows
WHERE NOT listed AND faults <> ''
