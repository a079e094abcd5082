-- uses: codes_sent
WITH code_sets AS (
    SELECT code AS code_1, '' AS code_2, '' AS code_3 FROM codes_sent
    UNION ALL
    SELECT a.code, b.code, ''
    FROM codes_sent AS a
    JOIN codes_sent AS b ON a.vin = b.vin AND a.code < b.code
    UNION ALL
    SELECT a.code, b.code, c.code
    FROM codes_sent AS a
    JOIN codes_sent AS b ON a.vin = b.vin AND a.code < b.code
    JOIN codes_sent AS c ON b.vin = c.vin AND b.code < c.code
),
fleet AS (SELECT count(DISTINCT vin) AS size FROM codes_sent)
SELECT *, count(*) AS vehicles, count(*) / (SELECT size FROM fleet) AS support
FROM code_sets
GROUP BY code_1, code_2, code_3
HAVING count(*) >= 2 AND 100 * count(*) >= (SELECT size FROM fleet)
