-- uses: legs
SELECT
    vin,
    min(ping_time) AS started_at,
    max(ping_time) AS ended_at,
    count(*) AS fixes,
    avg(latitude) AS latitude,
    avg(longitude) AS longitude
FROM (
    SELECT
        *,
        count(*) FILTER (leg_s > 300 OR leg_m / leg_s >= 1)
            OVER (PARTITION BY vin ORDER BY ping_time) AS run_no
    FROM legs
)
GROUP BY vin, run_no
HAVING epoch_us(max(ping_time)) - epoch_us(min(ping_time)) >= 180000000
