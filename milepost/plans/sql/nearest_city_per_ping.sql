-- uses: fixes, cities
SELECT vin, ping_time, nearest.city_name, nearest.distance_m
FROM fixes
LEFT JOIN (
    SELECT
        place.latitude,
        place.longitude,
        min({'distance_m': 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(cities.latitude - place.latitude) / 2) ** 2
            + cos(radians(place.latitude)) * cos(radians(cities.latitude))
            * sin(radians(cities.longitude - place.longitude) / 2) ** 2
        ))), 'city_name': city_name}) AS nearest
    FROM (SELECT DISTINCT latitude, longitude FROM fixes) AS place, cities
    GROUP BY ALL
) USING (latitude, longitude)
