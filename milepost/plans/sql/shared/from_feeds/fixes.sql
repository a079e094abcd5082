-- Feed pings that are not late by their own feed's and vehicle's clock, one per instant.
-- uses: feed_pings
SELECT * FROM (
    SELECT * FROM feed_pings
    QUALIFY max(epoch_us(ping_time)) OVER (PARTITION BY feed, vin ORDER BY record_id, element_no)
        - epoch_us(ping_time) <= 20000000
)
QUALIFY row_number() OVER (
    PARTITION BY vin, ping_time ORDER BY feed DESC, record_id, element_no
) = 1
