-- uses: legs, typed_vehicles
SELECT
    vin,
    local_day,
    count(*) AS fixes,
    sum(leg_m) AS metres,
    CASE WHEN folded_make = 'mercedes-benz' THEN greatest(sum(leg_m) - 20000, 0) END AS excess_m
FROM legs
LEFT JOIN typed_vehicles USING (vin)
GROUP BY vin, local_day, folded_make
