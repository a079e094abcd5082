-- uses: fixes
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INT AS grid_row,
    floor(longitude * cells_per_degree)::INT AS grid_col,
    count(*) AS fixes,
    count(DISTINCT vin) AS vehicles
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM fixes)
GROUP BY ALL
