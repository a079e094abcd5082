-- uses: fixes, crash_fixes
SELECT crashed_vin, witness_vin, crashed_at, count(*) AS sightings, min(away_m) AS closest_m
FROM (
    SELECT
        crash.vin AS crashed_vin,
        fixes.vin AS witness_vin,
        crash.ping_time AS crashed_at,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(fixes.latitude - crash.latitude) / 2) ** 2
            + cos(radians(crash.latitude)) * cos(radians(fixes.latitude))
            * sin(radians(fixes.longitude - crash.longitude) / 2) ** 2
        ))) AS away_m
    FROM crash_fixes AS crash
    JOIN fixes
        ON crash.vin <> fixes.vin
        AND abs(epoch_us(crash.ping_time) - epoch_us(fixes.ping_time)) <= 120000000
)
WHERE away_m <= 1000
GROUP BY ALL
