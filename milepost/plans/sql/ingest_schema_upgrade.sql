-- uses: feed_pings
SELECT
    vin,
    ping_time,
    latitude,
    longitude,
    seq,
    CASE WHEN job_version = 2 THEN obd_codes END AS obd_codes,
    job_version
FROM feed_pings
JOIN (
    SELECT poll_id, if(polled_at < TIMESTAMPTZ '2024-11-05 18:00:00+00', 1, 2) AS job_version
    FROM beta_pages
) ON feed = 'beta' AND record_id = poll_id
QUALIFY row_number() OVER (
    PARTITION BY vin ORDER BY ping_time DESC, job_version DESC, poll_id DESC, element_no DESC
) = 1
