-- uses: fixes
WITH RECURSIVE visits AS (
    SELECT DISTINCT
        vin,
        [floor(latitude * 64)::INT, floor(longitude * 64)::INT] AS square,
        time_bucket(INTERVAL 1 MINUTE, ping_time) AS minute_start
    FROM fixes
),
links AS MATERIALIZED (
    SELECT a.vin AS one, b.vin AS other
    FROM visits AS a
    JOIN visits AS b USING (square, minute_start)
    WHERE a.vin <> b.vin
    GROUP BY ALL
    HAVING count(DISTINCT square) >= 8
),
connected AS (
    SELECT one AS vin, one AS reached FROM links
    UNION
    SELECT vin, other FROM connected JOIN links ON one = reached
)
SELECT vin, min(reached) AS group_vin, count(*) AS group_size, companions
FROM connected
JOIN (SELECT one AS vin, count(*) AS companions FROM links GROUP BY one) USING (vin)
GROUP BY vin, companions
