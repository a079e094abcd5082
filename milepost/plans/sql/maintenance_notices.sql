-- uses: notices, typed_vehicles
SELECT
    line_id,
    vin,
    notice_num,
    type_key,
    note,
    printf('MAINTENANCE NOTICE: %03d FOR %s (%s) - %s', notice_num, vin, type_key, note) AS message
FROM notices
JOIN typed_vehicles USING (type_key)
