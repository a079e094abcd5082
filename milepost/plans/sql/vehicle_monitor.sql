-- uses: on_time/fixes, speeds, fix_areas, limit_crossings, dispatches
WITH last_speeds AS (
    SELECT vin, arg_max(speed_mps, window_end) AS speed_mps FROM speeds WHERE fixes > 1 GROUP BY vin
),
last_areas AS (
    SELECT vin, arg_max_null(area_name, ping_time) AS area_name FROM fix_areas GROUP BY vin
),
alerts AS (SELECT vin, count(*) AS alert_days FROM limit_crossings GROUP BY vin)
SELECT
    vin,
    CASE
        WHEN journal_no IS NOT NULL THEN 'CRASHED' WHEN speed_mps > 33.528 THEN 'SPEEDING' ELSE ''
    END AS status,
    'help dispatched from ' || city_name AS note,
    area_name,
    coalesce(alert_days, 0)::INT AS alert_days
FROM (SELECT DISTINCT vin FROM pings)
LEFT JOIN dispatches USING (vin)
LEFT JOIN last_speeds USING (vin)
LEFT JOIN last_areas USING (vin)
LEFT JOIN alerts USING (vin)
