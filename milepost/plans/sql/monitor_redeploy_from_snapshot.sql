-- uses: valid_areas
WITH placed AS (
    SELECT *, received_at >= TIMESTAMPTZ '2024-11-02 00:00:00+00' AS is_live
    FROM pings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND isfinite(latitude + longitude)
),
fixes AS (
    SELECT * FROM placed
    WHERE epoch_us(received_at) - epoch_us(ping_time) BETWEEN 0 AND 20000000
    QUALIFY row_number() OVER (PARTITION BY is_live, vin, ping_time ORDER BY journal_no) = 1
),
labelled AS (
    SELECT is_live, journal_no, vin, ping_time, min(area_name) AS new_area
    FROM fixes
    LEFT JOIN valid_areas
        ON latitude > min_latitude AND latitude < max_latitude
        AND longitude > min_longitude AND longitude < max_longitude
    GROUP BY ALL
)
SELECT
    journal_no,
    'area' AS kind,
    vin,
    lag(new_area) OVER (PARTITION BY vin ORDER BY is_live, ping_time) AS old_area,
    new_area
FROM labelled
QUALIFY is_live AND old_area IS DISTINCT FROM new_area
UNION ALL
SELECT min(journal_no), 'crash', vin, NULL, NULL
FROM placed
WHERE is_live AND list_contains(obd_codes, 'B0001')
GROUP BY vin
