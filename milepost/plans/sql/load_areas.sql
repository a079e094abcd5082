-- uses: valid_areas
SELECT
    areas.area_name,
    a.area_name IS NOT NULL AS is_valid,
    coalesce(
        list(b.area_name ORDER BY b.area_name) FILTER (b.area_name IS NOT NULL), []
    ) AS overlaps_with
FROM areas
LEFT JOIN valid_areas AS a ON a.area_name = areas.area_name
LEFT JOIN valid_areas AS b
    ON a.area_name <> b.area_name
    AND greatest(a.min_latitude, b.min_latitude) < least(a.max_latitude, b.max_latitude)
    AND greatest(a.min_longitude, b.min_longitude) < least(a.max_longitude, b.max_longitude)
GROUP BY ALL
