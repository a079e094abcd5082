-- The well-formed lines of the map file.
SELECT city_name, line_id, degrees[1] AS latitude, degrees[2] AS longitude, neighbours
FROM (
    SELECT
        line_id,
        fields[1] AS city_name,
        list_filter(fields[4:], lambda name: name <> '') AS neighbours,
        list_transform(
            list_transform(fields[2:3], lambda text: regexp_split_to_array(text, '[ \t]+')),
            lambda dms: CASE
                WHEN regexp_full_match(
                    array_to_string(dms, ' ') || ' ', '([+-]?\d+(\.\d+)?([eE][+-]?\d+)? ){3}'
                )
                THEN if(dms[1] LIKE '-%', -1, 1)
                    * (abs(dms[1]::DOUBLE) + dms[2]::DOUBLE / 60 + dms[3]::DOUBLE / 3600)
            END
        ) AS degrees
    FROM (
        SELECT line_id, [trim(f, E' \t\r\n') FOR f IN string_split(line, ',')] AS fields
        FROM city_lines
    )
)
WHERE city_name <> '' AND degrees[1] BETWEEN -90 AND 90 AND degrees[2] BETWEEN -180 AND 180
