-- The fix at which a premium vehicle's daily distance reaches 20 km.
-- uses: legs, typed_vehicles
SELECT vin, local_day, min(ping_time) AS reached_at, arg_min(total_m, ping_time) AS metres
FROM (
    SELECT *, sum(leg_m) OVER (PARTITION BY vin, local_day ORDER BY ping_time) AS total_m
    FROM legs
    WHERE vin IN (SELECT vin FROM typed_vehicles WHERE folded_make = 'mercedes-benz')
)
WHERE total_m >= 20000
GROUP BY ALL
