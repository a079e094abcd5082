-- uses: on_time/fixes, legs
SELECT vin, count(*) AS fixes, max(ping_time) AS last_time, sum(leg_m) AS metres
FROM legs
GROUP BY vin
