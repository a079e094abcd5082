SELECT
    vin,
    count(*) AS pings,
    count(*) FILTER (lag_us > 20000000) AS late_pings,
    max(lag_us) AS max_lag_us
FROM (
    SELECT vin, max(epoch_us(ping_time)) OVER (ORDER BY journal_no) - epoch_us(ping_time) AS lag_us
    FROM (SELECT DISTINCT * FROM pings WHERE ping_time IS NOT NULL)
)
GROUP BY vin
