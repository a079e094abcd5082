-- uses: ingested_state
SELECT vin, latitude, longitude, ping_time, seq, obd_codes, status, note FROM ingested_state
