-- The well-formed notice lines.
SELECT
    line_id,
    try_cast(fields[1] AS BIGINT) AS notice_num,
    try_cast(fields[2] AS INT) || '|' || lower(fields[3]) || '|' || lower(fields[4]) AS type_key,
    regexp_replace(line, '^([^,]*,){4}', '') AS note
FROM (
    SELECT *, [trim(f, E' \t\r\n') FOR f IN string_split(line, ',')] AS fields
    FROM notice_lines
)
WHERE len(fields) >= 5
    AND regexp_full_match(fields[1], '[0-9]{1,9}') AND regexp_full_match(fields[2], '[0-9]{1,9}')
