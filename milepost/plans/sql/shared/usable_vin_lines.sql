-- The well-formed lines of the registry file.
SELECT
    line_id,
    fields[1] AS vin,
    try_cast(fields[2] AS INT) AS model_year,
    fields[3] AS make,
    fields[4] AS model
FROM (
    SELECT line_id, [trim(f, E' \t\r\n') FOR f IN string_split(line, ',')] AS fields
    FROM vin_lines
)
WHERE len(fields) = 4 AND fields[1] <> '' AND regexp_full_match(fields[2], '[0-9]{1,9}')
