-- uses: legs
SELECT vin, ping_time, leg_m, sum(leg_m) OVER (PARTITION BY vin ORDER BY ping_time) AS total_m
FROM legs
