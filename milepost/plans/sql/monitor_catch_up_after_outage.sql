-- uses: from_feeds/fixes, speeds, area_changes, limit_crossings
SELECT vin, 'speed' AS kind, window_end AS alert_at, detail
FROM (SELECT *, if(speed_mps > 33.528, 'SPEEDING', '') AS detail FROM speeds WHERE fixes > 1)
QUALIFY detail <> lag(detail, 1, '') OVER (PARTITION BY vin ORDER BY window_end)
UNION ALL
SELECT vin, 'area', ping_time, new_area FROM area_changes
UNION ALL
SELECT vin, 'mileage', reached_at, NULL FROM limit_crossings
