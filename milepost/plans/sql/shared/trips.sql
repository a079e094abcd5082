-- Runs of fixes with gaps under five minutes.
-- uses: legs
SELECT
    vin,
    min(ping_time) AS started_at,
    max(ping_time) AS ended_at,
    count(*) AS fixes,
    coalesce(sum(leg_m) FILTER (leg_s < 300), 0) AS metres
FROM (
    SELECT
        *,
        count(*) FILTER (leg_s >= 300) OVER (PARTITION BY vin ORDER BY ping_time) AS trip_no
    FROM legs
)
GROUP BY vin, trip_no
