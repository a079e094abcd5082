-- The records of both feeds with the first reason, if any, to reject them.
-- uses: alpha_records, beta_records
SELECT
    *,
    CASE
        WHEN element_no = -1 THEN 'bad_body'
        WHEN NOT has_shape THEN 'bad_shape'
        WHEN coalesce(vin, '') = '' THEN 'bad_vin'
        WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'bad_position'
        WHEN (try_cast(seconds AS DOUBLE) BETWEEN 0 AND 4e9) IS NOT TRUE THEN 'bad_time'
        WHEN (seq >= 0) IS NOT TRUE THEN 'bad_sequence'
    END AS reason
FROM (SELECT * FROM alpha_records UNION ALL SELECT * FROM beta_records)
