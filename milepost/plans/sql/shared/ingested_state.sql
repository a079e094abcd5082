-- The saved entries with the newest of their own and the feeds' positions.
-- uses: entries, feed_pings
SELECT newest.* EXCLUDE (feed, record_id, element_no), status, note
FROM (
    SELECT * FROM (
        SELECT * EXCLUDE (status, note) FROM entries UNION ALL BY NAME SELECT * FROM feed_pings
    )
    QUALIFY row_number() OVER (
        PARTITION BY vin
        ORDER BY ping_time DESC NULLS LAST, feed DESC NULLS LAST, record_id DESC, element_no DESC
    ) = 1
) AS newest
LEFT JOIN entries USING (vin)
