-- uses: speeds
SELECT
    vin,
    min(window_end) AS first_window_end,
    max(window_end) AS last_window_end,
    count(*) AS windows,
    max(speed_mps) AS top_speed_mps
FROM (
    SELECT
        *,
        epoch_us(window_end)
            - 15000000 * row_number() OVER (PARTITION BY vin ORDER BY window_end) AS run
    FROM speeds
    WHERE speed_mps > 33.528
)
GROUP BY vin, run
