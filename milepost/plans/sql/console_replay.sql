-- uses: entries, commands, command_hits
WITH RECURSIVE steps AS (
    SELECT
        row_number() OVER (ORDER BY line_id) AS step_no,
        line_id,
        if(verb = 'select', 'SELECTED', '') AS sets
    FROM commands
    WHERE verb <> 'query'
),
states AS (
    SELECT 0::BIGINT AS done, vin, status, 0 AS changes, NULL::BIGINT AS last_line_id FROM entries
    UNION ALL
    SELECT
        step_no,
        states.vin,
        if(hit.vin IS NULL, states.status, sets),
        changes + (hit.vin IS NOT NULL AND states.status IS DISTINCT FROM sets)::INT,
        coalesce(hit.line_id, last_line_id)
    FROM states
    JOIN steps ON step_no = done + 1
    LEFT JOIN command_hits AS hit
        ON hit.line_id = steps.line_id AND hit.vin = states.vin
        AND hit.status IS NOT DISTINCT FROM states.status
)
SELECT vin, status, changes, last_line_id FROM states WHERE done = (SELECT count(*) FROM steps)
