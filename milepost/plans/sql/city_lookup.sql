-- uses: cities
SELECT
    plan_id,
    a.latitude AS from_latitude,
    a.longitude AS from_longitude,
    b.latitude AS to_latitude,
    b.longitude AS to_longitude,
    CASE WHEN a.latitude + b.latitude IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) END AS metres
FROM route_plans
LEFT JOIN cities AS a ON a.city_name = from_city
LEFT JOIN cities AS b ON b.city_name = to_city
