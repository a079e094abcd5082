-- Each command's comparisons. `accepts` lists the signs of field minus value that satisfy one.
-- uses: commands
SELECT
    line_id,
    field,
    try_cast(test.value AS DOUBLE) AS number,
    test.value[2:-2] AS text,
    CASE test.op
        WHEN '=' THEN [0] WHEN '<' THEN [-1] WHEN '>' THEN [1]
        WHEN '<=' THEN [-1, 0] WHEN '>=' THEN [0, 1] ELSE [-1, 1]
    END AS accepts
FROM (
    SELECT
        line_id,
        part.field,
        unnest(if(
            part.op <> '',
            [{'op': part.op, 'value': part.value}],
            [{'op': '>=', 'value': part.low}, {'op': '<=', 'value': part.high}]
        )) AS test
    FROM (
        SELECT
            line_id,
            unnest(regexp_extract_all(
                text,
                '(latitude|longitude|time|sequence|vin|status|note)'
                    || '(?:\s*([<>!=]+)\s*(''[^'']*''|\S+)'
                    || '|\s+(?i:between)\s+(''[^'']*''|\S+)\s+(?i:and)\s+(''[^'']*''|\S+))',
                ['field', 'op', 'value', 'low', 'high']
            )) AS part
        FROM commands
    )
)
