-- uses: cities, edges, fixes
WITH roads AS (
    SELECT DISTINCT least(from_city, to_city) AS city_a, greatest(from_city, to_city) AS city_b
    FROM edges
    WHERE is_known AND from_city <> to_city
),
boxes AS MATERIALIZED (
    SELECT
        roads.*,
        a.latitude AS a_latitude,
        a.longitude AS a_longitude,
        69 * (b.latitude - a.latitude) AS road_north,
        54 * (b.longitude - a.longitude) AS road_east,
        least(a.latitude, b.latitude) - 0.01 AS min_latitude,
        greatest(a.latitude, b.latitude) + 0.01 AS max_latitude,
        least(a.longitude, b.longitude) - 0.01 AS min_longitude,
        greatest(a.longitude, b.longitude) + 0.01 AS max_longitude
    FROM roads
    JOIN cities AS a ON a.city_name = city_a
    JOIN cities AS b ON b.city_name = city_b
),
nearby AS (
    SELECT
        *,
        69 * (latitude - a_latitude) AS north,
        54 * (longitude - a_longitude) AS east,
        least(1, greatest(
            0, (north * road_north + east * road_east) / nullif(road_north ** 2 + road_east ** 2, 0)
        )) AS foot
    FROM boxes
    JOIN fixes
        ON latitude BETWEEN min_latitude AND max_latitude
        AND longitude BETWEEN min_longitude AND max_longitude
)
SELECT city_a, city_b, count(vin) AS fixes, count(DISTINCT vin) AS vehicles
FROM roads
LEFT JOIN (
    SELECT * FROM nearby
    WHERE sqrt((north - foot * road_north) ** 2 + (east - foot * road_east) ** 2) <= 0.25
) USING (city_a, city_b)
GROUP BY ALL
