-- uses: entries, commands, command_hits
SELECT
    line_id,
    verb IS NOT NULL AS accepted,
    verb,
    CASE WHEN accepted THEN coalesce(hits, 0) END AS matches
FROM console_lines
LEFT JOIN commands USING (line_id)
LEFT JOIN (
    SELECT line_id, count(*) AS hits
    FROM command_hits AS hit
    JOIN entries ON hit.vin = entries.vin AND hit.status IS NOT DISTINCT FROM entries.status
    GROUP BY line_id
) USING (line_id)
