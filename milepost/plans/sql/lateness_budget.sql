SELECT
    CASE
        WHEN regexp_matches(vin, '[02468]$') THEN 'alpha'
        WHEN regexp_matches(vin, '[13579]$') THEN 'beta'
    END AS feed,
    allowed_s,
    count(*) AS fixes,
    count(*) FILTER (delay_s > allowed_s) AS lost_fixes,
    count(DISTINCT vin) FILTER (delay_s > allowed_s) AS affected_vehicles
FROM (
    SELECT
        vin,
        min(epoch_us(received_at) - epoch_us(ping_time)) / 1e6 AS delay_s,
        unnest([2, 5, 10, 20, 60, 300, 3600]) AS allowed_s
    FROM pings
    WHERE received_at >= ping_time AND isfinite(latitude + longitude)
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY vin, ping_time
)
GROUP BY ALL
