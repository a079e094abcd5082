-- Each status that speed, a crash or a command would give a vehicle.
-- uses: fixes, speeds, crash_fixes, commands, conditions
WITH spatial_commands AS (
    SELECT * FROM commands
    WHERE verb <> 'query'
        AND line_id NOT IN (
            SELECT line_id FROM conditions WHERE field NOT IN ('latitude', 'longitude')
        )
),
console_events AS (
    SELECT asked.vin, issued_at, line_id, if(verb = 'select', 'SELECTED', '') AS sets
    FROM (SELECT * FROM spatial_commands, (SELECT DISTINCT vin FROM fixes)) AS asked
    ASOF JOIN fixes ON asked.vin = fixes.vin AND issued_at >= ping_time
    JOIN conditions USING (line_id)
    GROUP BY ALL
    HAVING bool_and(
        list_contains(accepts, sign(if(field = 'latitude', latitude, longitude) - number))
    )
)
SELECT
    vin,
    window_end AS changed_at,
    0 AS turn,
    0 AS line_id,
    'speed' AS writer,
    if(speed_mps > 33.528, 'SPEEDING', '') AS sets
FROM speeds
WHERE fixes > 1
UNION ALL
SELECT vin, ping_time, 1, 0, 'crash', 'CRASHED' FROM crash_fixes
UNION ALL
SELECT vin, issued_at, 2, line_id, 'console', sets FROM console_events
