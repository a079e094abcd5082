-- uses: on_time/fixes, fix_areas
SELECT
    area_name,
    coalesce(list(vin ORDER BY vin) FILTER (vin IS NOT NULL), []) AS vins,
    count(vin) AS vehicle_count
FROM areas
LEFT JOIN (
    SELECT vin, arg_max_null(area_name, ping_time) AS area_name FROM fix_areas GROUP BY vin
) USING (area_name)
GROUP BY area_name
