-- uses: on_time/fixes, trips
SELECT vin, started_at, ended_at, fixes, metres FROM trips
