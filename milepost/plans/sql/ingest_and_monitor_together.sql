-- uses: ingested_state, feed_pings, cities
WITH crash AS (
    SELECT * FROM feed_pings
    WHERE list_contains(obd_codes, 'B0001')
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ping_time, record_id, element_no) = 1
),
helped AS (
    SELECT vin, true AS crashed, city_name
    FROM crash
    LEFT JOIN cities ON true
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(cities.latitude - crash.latitude) / 2) ** 2
        + cos(radians(crash.latitude)) * cos(radians(cities.latitude))
        * sin(radians(cities.longitude - crash.longitude) / 2) ** 2
    ))), city_name) = 1
)
SELECT
    vin,
    latitude,
    longitude,
    ping_time,
    if(crashed, 'CRASHED', status) AS status,
    if(crashed, 'help dispatched from ' || city_name, note) AS note
FROM ingested_state
LEFT JOIN helped USING (vin)
