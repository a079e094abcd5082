-- uses: entries
SELECT
    vin,
    vehicles.vin IS NOT NULL AS is_registered,
    entries.vin IS NOT NULL AS has_entry,
    coalesce(writes, 0) AS pings,
    last_ping_time,
    ping_time AS entry_time,
    last_ping_time IS NOT NULL AND (ping_time IS NULL OR ping_time < last_ping_time) AS is_outdated
FROM vehicles
FULL JOIN entries USING (vin)
FULL JOIN (
    SELECT vin, count(DISTINCT journal_no) AS writes, max(ping_time) AS last_ping_time
    FROM pings
    GROUP BY vin
) USING (vin)
