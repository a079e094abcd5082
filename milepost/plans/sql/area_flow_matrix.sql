-- uses: fix_areas
SELECT
    from_area,
    to_area,
    count(*) AS journeys,
    count(DISTINCT vin) AS vehicles,
    min(micros) / 1e6 AS quickest_s
FROM (
    SELECT
        vin,
        lag(area_name) OVER inside AS from_area,
        area_name AS to_area,
        epoch_us(ping_time) - lag(epoch_us(ping_time)) OVER inside AS micros
    FROM fix_areas
    WHERE area_name IS NOT NULL
    WINDOW inside AS (PARTITION BY vin ORDER BY ping_time)
)
WHERE from_area <> to_area
GROUP BY ALL
