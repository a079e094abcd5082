-- uses: entries, dispatches
SELECT
    entries.* REPLACE (
        if(journal_no IS NULL, status, 'CRASHED') AS status,
        if(journal_no IS NULL, note, 'help dispatched from ' || city_name) AS note
    )
FROM entries
LEFT JOIN dispatches USING (vin)
UNION ALL BY NAME
SELECT vin FROM dispatches ANTI JOIN entries USING (vin)
