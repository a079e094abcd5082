-- Each vehicle's speed in each four-minute window that holds one of its fixes.
-- uses: fixes
SELECT
    vin,
    make_timestamptz(start_us) AS window_start,
    make_timestamptz(start_us + 240000000) AS window_end,
    fixes,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(last_latitude - first_latitude) / 2) ** 2
        + cos(radians(first_latitude)) * cos(radians(last_latitude))
        * sin(radians(last_longitude - first_longitude) / 2) ** 2
    ))) / nullif(seconds, 0) AS speed_mps
FROM (
    SELECT
        vin,
        epoch_us(time_bucket(INTERVAL 15 SECOND, ping_time)) - back * 15000000 AS start_us,
        count(*) AS fixes,
        (max(epoch_us(ping_time)) - min(epoch_us(ping_time))) / 1e6 AS seconds,
        arg_min(latitude, ping_time) AS first_latitude,
        arg_min(longitude, ping_time) AS first_longitude,
        arg_max(latitude, ping_time) AS last_latitude,
        arg_max(longitude, ping_time) AS last_longitude
    FROM (SELECT *, unnest(range(16)) AS back FROM fixes)
    GROUP BY ALL
)
