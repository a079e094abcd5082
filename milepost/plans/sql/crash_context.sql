-- uses: fixes, crash_fixes
SELECT
    vin,
    crashed_at,
    arg_max(away_m / before_s, before_s) FILTER (before_s > 0) AS speed_mps,
    list_sort(list_filter(
        list_distinct(flatten(list(obd_codes) FILTER (before_s >= 0))),
        lambda code: code NOT IN ('', 'B0001')
    )) AS prior_codes,
    max(away_m) FILTER (before_s < 0) AS moved_m
FROM (
    SELECT
        vin,
        crash.ping_time AS crashed_at,
        fixes.obd_codes,
        (epoch_us(crash.ping_time) - epoch_us(fixes.ping_time)) / 1e6 AS before_s,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(fixes.latitude - crash.latitude) / 2) ** 2
            + cos(radians(crash.latitude)) * cos(radians(fixes.latitude))
            * sin(radians(fixes.longitude - crash.longitude) / 2) ** 2
        ))) AS away_m
    FROM crash_fixes AS crash
    JOIN fixes USING (vin)
)
WHERE before_s <= 240
GROUP BY vin, crashed_at
