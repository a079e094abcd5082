-- Each fix with the areas that strictly contain it.
-- uses: fixes, valid_areas
SELECT vin, ping_time, min(area_name) AS area_name, count(area_name)::INT AS area_count
FROM fixes
LEFT JOIN valid_areas
    ON latitude > min_latitude AND latitude < max_latitude
    AND longitude > min_longitude AND longitude < max_longitude
GROUP BY ALL
