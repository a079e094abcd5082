-- Every alpha line with its fields; a field that is no number is null.
SELECT
    'alpha' AS feed,
    line_id AS record_id,
    0 AS element_no,
    len(fields) >= 4 AS has_shape,
    fields[1] AS vin,
    try_cast(numbers[2] AS DOUBLE) AS latitude,
    try_cast(numbers[3] AS DOUBLE) AS longitude,
    numbers[4] AS seconds,
    0::BIGINT AS seq,
    NULL::VARCHAR[] AS obd_codes
FROM (
    SELECT
        *,
        list_transform(
            fields, lambda f: if(regexp_full_match(f, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'), f, NULL)
        ) AS numbers
    FROM (
        SELECT line_id, [trim(f, E' \t\r\n') FOR f IN string_split(line, ',')] AS fields
        FROM alpha_lines
    )
)
