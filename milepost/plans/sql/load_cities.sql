-- uses: cities
SELECT city_name, line_id, latitude, longitude, neighbours FROM cities
