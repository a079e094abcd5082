-- uses: on_time/fixes
SELECT DISTINCT
    journal_no,
    vin,
    ping_time,
    CASE
        WHEN ping_time IS NULL OR (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
            THEN 'invalid'
        WHEN received_at < ping_time THEN 'early'
        WHEN epoch_us(received_at) - epoch_us(ping_time) > 20000000 THEN 'late'
        WHEN journal_no IN (SELECT journal_no FROM fixes) THEN 'clean'
        ELSE 'repeat'
    END AS verdict
FROM pings
