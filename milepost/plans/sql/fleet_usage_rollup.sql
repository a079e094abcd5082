-- uses: legs, typed_vehicles
SELECT
    ['model', 'make', 'fleet'][1 + grouping(folded_make) + grouping(folded_model)] AS grain,
    folded_make AS make,
    folded_model AS model,
    count(*) AS vehicles,
    count(driven_m) AS active_vehicles,
    count(*) FILTER (crashed) AS crashed_vehicles,
    coalesce(sum(driven_m), 0) AS metres
FROM typed_vehicles
LEFT JOIN (
    SELECT vin, sum(leg_m) AS driven_m, bool_or(list_contains(obd_codes, 'B0001')) AS crashed
    FROM legs
    GROUP BY vin
) USING (vin)
GROUP BY ROLLUP (folded_make, folded_model)
