-- uses: dispatches
SELECT *, 'CRASH DETECTED: ' || vin || ' HELP DISPATCHED FROM: ' || city_name AS message
FROM dispatches
