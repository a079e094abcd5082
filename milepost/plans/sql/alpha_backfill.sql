-- uses: feed_pings
SELECT vin, ping_time, record_id AS line_id, latitude, longitude
FROM feed_pings
ANTI JOIN pings USING (vin, ping_time)
WHERE feed = 'alpha'
QUALIFY row_number() OVER (PARTITION BY vin, ping_time ORDER BY record_id) = 1
