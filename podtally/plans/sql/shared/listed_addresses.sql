-- The listed addresses, each with the owner of the narrowest range around it.
-- uses: address_numbers, usable_ranges
SELECT address, first(owner_name ORDER BY high - low, owner_name) AS owner_name
FROM address_numbers
JOIN usable_ranges ON number BETWEEN low AND high
GROUP BY address
