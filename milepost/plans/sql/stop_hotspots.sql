-- uses: legs
WITH RECURSIVE still AS (
    SELECT vin, [floor(latitude * 512)::INT, floor(longitude * 512)::INT] AS square
    FROM legs
    WHERE leg_s <= 300 AND leg_m / leg_s < 1
),
busy AS (SELECT square FROM still GROUP BY square HAVING count(*) >= 2),
touching AS MATERIALIZED (
    SELECT a.square AS one, b.square AS other
    FROM busy AS a
    JOIN busy AS b ON abs(a.square[1] - b.square[1]) <= 1 AND abs(a.square[2] - b.square[2]) <= 1
),
connected AS (
    SELECT square, square AS reached FROM busy
    UNION
    SELECT square, other FROM connected JOIN touching ON one = reached
)
SELECT
    first_square[1] AS grid_row,
    first_square[2] AS grid_col,
    count(DISTINCT square) AS squares,
    count(*) AS still_fixes,
    count(DISTINCT vin) AS vehicles
FROM (SELECT square, min(reached) AS first_square FROM connected GROUP BY square)
JOIN still USING (square)
GROUP BY first_square
