-- Each fix with the distance and time from the vehicle's previous one.
-- uses: fixes
SELECT
    *,
    (ping_time AT TIME ZONE 'America/New_York')::DATE AS local_day,
    (epoch_us(ping_time) - epoch_us(prev_time)) / 1e6 AS leg_s,
    CASE WHEN prev_time IS NULL THEN 0 ELSE 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(latitude - prev_latitude) / 2) ** 2
        + cos(radians(prev_latitude)) * cos(radians(latitude))
        * sin(radians(longitude - prev_longitude) / 2) ** 2
    ))) END AS leg_m
FROM (
    SELECT
        *,
        lag(ping_time) OVER track AS prev_time,
        lag(latitude) OVER track AS prev_latitude,
        lag(longitude) OVER track AS prev_longitude
    FROM fixes
    WINDOW track AS (PARTITION BY vin ORDER BY ping_time)
)
