-- uses: feed_pings
SELECT
    feed_pings.* EXCLUDE (seq, obd_codes),
    make,
    model,
    floor(latitude)::INT AS grid_row,
    floor(longitude)::INT AS grid_col
FROM feed_pings
LEFT JOIN vehicles USING (vin)
