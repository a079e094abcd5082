-- uses: on_time/fixes, limit_crossings
SELECT vin, local_day, reached_at, metres FROM limit_crossings
