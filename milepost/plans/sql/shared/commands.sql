-- The well-formed console lines.
SELECT line_id, issued_at, lower(regexp_extract(text, '^\w+')) AS verb, text
FROM (
    SELECT
        *,
        trim(line, E' \t\r\n') AS text,
        '(\s*(<=|>=|<>|!=|=|<|>)\s*VALUE|\s+(?i:between)\s+VALUE\s+(?i:and)\s+VALUE)' AS test,
        '((latitude|longitude|time|sequence)'
            || replace(test, 'VALUE', '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            || '|(vin|status|note)' || replace(test, 'VALUE', '''[^'']*''') || ')' AS condition
    FROM console_lines
)
WHERE regexp_full_match(
    text, '(?i:query|select|deselect)\s+' || condition || '(\s+(?i:and)\s+' || condition || ')*'
)
