-- uses: fix_areas
SELECT
    vin,
    ping_time,
    lag(area_name) OVER (PARTITION BY vin ORDER BY ping_time) AS old_area,
    area_name AS new_area
FROM fix_areas
QUALIFY old_area IS DISTINCT FROM new_area
