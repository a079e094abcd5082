SELECT
    journal_no,
    vin,
    if(lag(journal_no) OVER writes IS NULL, 'ADDED', 'UPDATED') AS change_type,
    lag(ping_time) OVER writes AS old_time,
    lag(latitude) OVER writes AS old_latitude,
    lag(longitude) OVER writes AS old_longitude,
    ping_time AS new_time,
    latitude AS new_latitude,
    longitude AS new_longitude
FROM (SELECT DISTINCT * FROM pings)
WINDOW writes AS (PARTITION BY vin ORDER BY journal_no)
QUALIFY received_at >= TIMESTAMPTZ '2024-11-03 00:00:00+00'
