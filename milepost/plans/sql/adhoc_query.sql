-- uses: entries
SELECT vin, latitude, longitude, ping_time, seq, status, doc
FROM entries
JOIN vehicle_entries USING (vin)
WHERE latitude BETWEEN 35 AND 37 AND longitude BETWEEN -84 AND -80
