-- Each change that speed, a crash or a command makes to a vehicle's status.
-- uses: status_writes
WITH effective AS (
    SELECT * FROM status_writes
    QUALIFY writer <> 'speed' OR last_value(nullif(writer, 'speed') IGNORE NULLS) OVER (
        PARTITION BY vin ORDER BY changed_at, turn, line_id
    ) IS DISTINCT FROM 'crash'
),
changes AS (
    SELECT
        *,
        lag(sets, 1, '') OVER (PARTITION BY vin ORDER BY changed_at, turn, line_id) AS old_status
    FROM effective
    QUALIFY old_status <> sets
)
SELECT
    vin,
    row_number() OVER (PARTITION BY vin ORDER BY changed_at, turn, line_id)::INT AS change_no,
    changed_at,
    old_status,
    sets AS new_status,
    writer
FROM changes
