-- uses: speeds
SELECT
    local_day,
    row_number() OVER (PARTITION BY local_day ORDER BY speeding_windows DESC, vin)::INT AS place,
    vin,
    speeding_windows,
    make,
    model
FROM (
    SELECT
        (window_end AT TIME ZONE 'America/New_York')::DATE AS local_day,
        vin,
        count(*) AS speeding_windows
    FROM speeds
    WHERE speed_mps > 33.528
    GROUP BY ALL
)
LEFT JOIN vehicles USING (vin)
QUALIFY place <= 10
