-- uses: fixes
SELECT vin, ping_time, 'beta' AS feed, latitude, longitude, seq, obd_codes
FROM fixes
WHERE regexp_matches(vin, '[13579]$')
UNION ALL
SELECT vin, ping_time, 'alpha', latitude, longitude, NULL, NULL
FROM fixes
WHERE regexp_matches(vin, '[02468]$')
