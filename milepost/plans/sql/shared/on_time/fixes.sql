-- Located pings that arrived within 20 seconds, one per vehicle and instant.
SELECT * FROM pings
WHERE epoch_us(received_at) - epoch_us(ping_time) BETWEEN 0 AND 20000000
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND isfinite(latitude + longitude)
QUALIFY row_number() OVER (PARTITION BY vin, ping_time ORDER BY journal_no) = 1
