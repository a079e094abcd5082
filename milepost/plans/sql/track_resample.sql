-- uses: legs
SELECT vin, ping_time AS tick, latitude, longitude, true AS is_observed
FROM legs
WHERE epoch_us(ping_time) % 30000000 = 0
UNION ALL
SELECT
    vin,
    make_timestamptz(tick_us),
    prev_latitude + (latitude - prev_latitude) * (tick_us - epoch_us(prev_time)) / 1e6 / leg_s,
    prev_longitude + (longitude - prev_longitude) * (tick_us - epoch_us(prev_time)) / 1e6 / leg_s,
    false
FROM (
    SELECT
        *,
        unnest(range(
            epoch_us(time_bucket(INTERVAL 30 SECOND, prev_time)) + 30000000,
            epoch_us(ping_time),
            30000000
        )) AS tick_us
    FROM legs
    WHERE leg_s <= 300
)
