-- uses: fixes, trips, cities
WITH ends AS (
    SELECT
        vin,
        ping_time,
        first(city_name ORDER BY 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(cities.latitude - fixes.latitude) / 2) ** 2
            + cos(radians(fixes.latitude)) * cos(radians(cities.latitude))
            * sin(radians(cities.longitude - fixes.longitude) / 2) ** 2
        ))), city_name) AS city_name
    FROM (SELECT vin, unnest([started_at, ended_at]) AS ping_time FROM trips WHERE fixes > 1)
    JOIN fixes USING (vin, ping_time)
    LEFT JOIN cities ON true
    GROUP BY ALL
)
SELECT
    a.city_name AS from_city,
    b.city_name AS to_city,
    count(*) AS trips,
    count(DISTINCT trips.vin) AS vehicles,
    median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS median_s
FROM trips
JOIN ends AS a ON a.vin = trips.vin AND a.ping_time = started_at
JOIN ends AS b ON b.vin = trips.vin AND b.ping_time = ended_at
GROUP BY ALL
