-- uses: feed_pings
SELECT
    record_id AS line_id,
    row_number() OVER (ORDER BY ping_time, vin, record_id) - 1 AS seq,
    vin,
    ping_time
FROM feed_pings
WHERE feed = 'alpha'
