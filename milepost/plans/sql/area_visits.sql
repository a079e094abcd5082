-- uses: fix_areas, area_changes
WITH visits AS (
    SELECT
        vin,
        ping_time AS entered_at,
        new_area AS area_name,
        lead(ping_time) OVER changes AS left_at,
        lead(new_area) OVER changes AS next_area
    FROM area_changes
    WINDOW changes AS (PARTITION BY vin ORDER BY ping_time)
)
SELECT
    vin,
    entered_at,
    area_name,
    count(*) AS fixes,
    left_at,
    next_area,
    (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS dwell_s
FROM visits
JOIN fix_areas USING (vin, area_name)
WHERE ping_time >= entered_at AND (left_at IS NULL OR ping_time < left_at)
GROUP BY ALL
