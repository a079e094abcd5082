SELECT
    vin,
    received_at AS last_heard_at,
    make_timestamptz(epoch_us(received_at) + 600000000) AS alert_at,
    lead(received_at) OVER (PARTITION BY vin ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT vin, received_at FROM pings)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM pings)) > alert_at
