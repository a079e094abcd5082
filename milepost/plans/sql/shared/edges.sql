-- Each city with each distinct neighbour that it lists.
-- uses: cities
SELECT
    a.city_name AS from_city,
    a.neighbour AS to_city,
    b.city_name IS NOT NULL AS is_known,
    coalesce(list_contains(b.neighbours, a.city_name), false) AS has_reverse,
    CASE WHEN is_known THEN 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) END AS metres,
    sqrt(
        (69 * (b.latitude - a.latitude)) ** 2 + (54 * (b.longitude - a.longitude)) ** 2
    ) AS flat_miles
FROM (SELECT *, unnest(list_distinct(neighbours)) AS neighbour FROM cities) AS a
LEFT JOIN cities AS b ON b.city_name = a.neighbour
