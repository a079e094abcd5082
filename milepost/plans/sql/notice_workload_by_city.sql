-- uses: notices, typed_vehicles, entries, cities
SELECT city_name, count(DISTINCT vin) AS vehicles, count(*) AS tasks
FROM (SELECT DISTINCT vin, notice_num FROM notices JOIN typed_vehicles USING (type_key))
LEFT JOIN (
    SELECT
        vin,
        first(city_name ORDER BY 2 * 6371000 * asin(sqrt(least(1,
            sin(radians(cities.latitude - entries.latitude) / 2) ** 2
            + cos(radians(entries.latitude)) * cos(radians(cities.latitude))
            * sin(radians(cities.longitude - entries.longitude) / 2) ** 2
        ))), city_name) AS city_name
    FROM entries, cities
    WHERE entries.latitude BETWEEN -90 AND 90 AND entries.longitude BETWEEN -180 AND 180
    GROUP BY vin
) USING (vin)
GROUP BY city_name
