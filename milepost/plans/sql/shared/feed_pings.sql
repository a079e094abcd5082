-- uses: feed_records
SELECT
    feed,
    record_id,
    element_no,
    vin,
    make_timestamptz((try_cast(seconds AS DECIMAL(24, 6)) * 1000000)::BIGINT) AS ping_time,
    latitude,
    longitude,
    seq,
    obd_codes
FROM feed_records
WHERE reason IS NULL
