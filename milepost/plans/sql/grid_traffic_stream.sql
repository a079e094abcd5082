-- uses: fixes
SELECT
    time_bucket(INTERVAL 15 MINUTE, ping_time) AS window_start,
    floor(latitude)::INT AS grid_row,
    floor(longitude)::INT AS grid_col,
    count(*) AS fixes,
    count(DISTINCT vin) AS vehicles,
    count(*) FILTER (epoch_us(received_at) - epoch_us(ping_time) > 20000000) AS late_fixes
FROM fixes
GROUP BY ALL
