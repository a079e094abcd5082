-- uses: dots
SELECT
    time_bucket(INTERVAL 1 SECOND, received_at) AS tick,
    vin,
    journal_no,
    pings.latitude,
    pings.longitude,
    colour,
    dot_size
FROM pings
JOIN dots USING (vin)
WHERE pings.latitude BETWEEN -90 AND 90 AND pings.longitude BETWEEN -180 AND 180
    AND isfinite(pings.latitude + pings.longitude)
QUALIFY row_number() OVER (PARTITION BY tick, vin ORDER BY journal_no DESC) = 1
