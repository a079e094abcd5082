-- uses: codes_sent, typed_vehicles
SELECT type_key, code, count(*) AS affected, reporting, count(*) / reporting AS affected_share
FROM codes_sent
JOIN typed_vehicles USING (vin)
JOIN (
    SELECT type_key, count(*) AS reporting
    FROM typed_vehicles
    WHERE vin IN (SELECT vin FROM pings WHERE obd_codes IS NOT NULL)
    GROUP BY type_key
) USING (type_key)
GROUP BY type_key, code, reporting
