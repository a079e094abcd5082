-- uses: fix_areas
SELECT vin, ping_time, area_name, area_count FROM fix_areas
