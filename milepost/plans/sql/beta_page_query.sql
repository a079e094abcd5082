-- uses: beta_log
SELECT
    request_name,
    row_number() OVER (PARTITION BY request_name ORDER BY seq)::INT AS row_no,
    seq,
    vin,
    ping_time,
    latitude,
    longitude
FROM (SELECT * FROM beta_log ORDER BY seq DESC LIMIT 120000)
JOIN (VALUES ('default', -1, 100000), ('paged', 123, 100)) AS requests (request_name, since, most)
    ON seq > since
QUALIFY row_no <= most
