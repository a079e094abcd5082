-- uses: usable_city_lines, usable_vin_lines, notices
SELECT
    source,
    line_id,
    line,
    coalesce(file_name, table_name || '.parquet') AS file_name,
    CASE
        WHEN trim(line, E' \t\r\n') = '' THEN 'blank'
        WHEN regexp_full_match(line, shape, 's') THEN 'bad_value'
        ELSE 'bad_shape'
    END AS reason
FROM (
    SELECT 'cities' AS source, 'city_lines' AS table_name, '.*,.*,.*' AS shape, NULL AS file_name, *
    FROM city_lines ANTI JOIN usable_city_lines USING (line_id)
    UNION ALL BY NAME
    SELECT 'vehicles' AS source, 'vin_lines' AS table_name, '([^,]*,){3}[^,]*' AS shape, *
    FROM vin_lines ANTI JOIN usable_vin_lines USING (line_id)
    UNION ALL BY NAME
    SELECT 'notices' AS source, 'notice_lines' AS table_name, '([^,]*,){4}.*' AS shape, *
    FROM notice_lines ANTI JOIN notices USING (line_id)
)
WHERE source <> 'cities' OR reason <> 'blank'
