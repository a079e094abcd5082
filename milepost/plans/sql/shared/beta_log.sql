-- The first ping received for each sequence number.
-- uses: feed_pings
SELECT * FROM feed_pings
WHERE feed = 'beta'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY record_id, element_no) = 1
