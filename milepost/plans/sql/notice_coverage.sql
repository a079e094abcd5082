-- uses: notices, typed_vehicles
SELECT
    notice_num,
    count(DISTINCT line_id) AS line_count,
    count(DISTINCT type_key) AS type_count,
    count(DISTINCT type_key) FILTER (vin IS NULL) AS unmatched_types,
    count(DISTINCT vin) AS vehicles
FROM notices
LEFT JOIN typed_vehicles USING (type_key)
GROUP BY notice_num
