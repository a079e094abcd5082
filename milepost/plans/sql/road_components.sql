-- uses: cities, edges
WITH RECURSIVE reaches AS (
    SELECT city_name AS origin, city_name AS target FROM cities
    UNION
    SELECT origin, to_city FROM reaches JOIN edges ON from_city = target AND is_known
)
SELECT there.origin AS city_name, min(there.target) AS component, count(*) AS cities
FROM reaches AS there
JOIN reaches AS back ON back.origin = there.target AND back.target = there.origin
GROUP BY there.origin
