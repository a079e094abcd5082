-- uses: cities
SELECT
    route_plans.*,
    a.latitude AS from_latitude,
    a.longitude AS from_longitude,
    b.latitude AS to_latitude,
    b.longitude AS to_longitude,
    sqrt(
        (69 * (b.latitude - a.latitude)) ** 2 + (54 * (b.longitude - a.longitude)) ** 2
    ) AS miles
FROM route_plans
JOIN cities AS a ON a.city_name = from_city
JOIN cities AS b ON b.city_name = to_city
WHERE mph BETWEEN 1 AND 200 AND isfinite(mph) AND leave_at IS NOT NULL
