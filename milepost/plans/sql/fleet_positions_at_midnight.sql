-- uses: legs
SELECT
    days.local_day,
    vin,
    ping_time,
    latitude,
    longitude,
    (days.local_day - legs.local_day)::INT AS days_silent
FROM (SELECT DISTINCT local_day FROM legs) AS days
JOIN legs ON legs.local_day <= days.local_day
QUALIFY row_number() OVER (PARTITION BY days.local_day, vin ORDER BY ping_time DESC) = 1
