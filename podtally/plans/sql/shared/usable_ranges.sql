-- The datacenter ranges whose ends are valid and in order.
-- uses: address_numbers
SELECT s.number AS low, e.number AS high, coalesce(owner_name, 'Unknown') AS owner_name
FROM datacenter_ranges
JOIN address_numbers AS s ON s.address = range_start
JOIN address_numbers AS e ON e.address = range_end
WHERE s.number <= e.number
