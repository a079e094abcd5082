-- uses: edges
SELECT from_city, to_city, is_known, has_reverse, metres, flat_miles FROM edges
