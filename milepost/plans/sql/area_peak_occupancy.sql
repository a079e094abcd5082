-- uses: area_changes
WITH crossings AS (
    SELECT vin, ping_time, new_area AS area_name, 1 AS change FROM area_changes
    UNION ALL
    SELECT vin, ping_time, old_area, -1 FROM area_changes
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY area_name ORDER BY ping_time) AS level FROM crossings
)
SELECT
    area_name,
    coalesce(max(level), 0)::BIGINT AS peak_vehicles,
    first(ping_time ORDER BY level DESC, ping_time) AS peak_at,
    count(DISTINCT vin) AS visitors
FROM areas
LEFT JOIN levels USING (area_name)
GROUP BY area_name
