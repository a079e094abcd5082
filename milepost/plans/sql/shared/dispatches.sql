-- Each vehicle's first crash ping to arrive, with the nearest city.
-- uses: cities
SELECT
    vin,
    journal_no,
    ping_time AS crashed_at,
    city_name,
    CASE WHEN city_name IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(cities.latitude - crash.latitude) / 2) ** 2
        + cos(radians(crash.latitude)) * cos(radians(cities.latitude))
        * sin(radians(cities.longitude - crash.longitude) / 2) ** 2
    ))) END AS distance_m
FROM (
    SELECT * FROM pings
    WHERE list_contains(obd_codes, 'B0001')
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND isfinite(latitude + longitude)
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY journal_no) = 1
) AS crash
LEFT JOIN cities ON true
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY distance_m, city_name) = 1
