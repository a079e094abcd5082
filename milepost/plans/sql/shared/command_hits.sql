-- Which command matches which entry, for each status that the entry can have.
-- uses: conditions, entries
SELECT line_id, vin, status
FROM (
    SELECT
        *,
        CASE field
            WHEN 'latitude' THEN latitude WHEN 'longitude' THEN longitude
            WHEN 'time' THEN epoch_us(ping_time) / 1e6 WHEN 'sequence' THEN seq
        END AS own_number,
        CASE field
            WHEN 'vin' THEN vin WHEN 'status' THEN status WHEN 'note' THEN note
        END AS own_text
    FROM conditions, (
        SELECT DISTINCT * REPLACE (unnest([status, '', 'SELECTED']) AS status) FROM entries
    )
)
GROUP BY line_id, vin, status
HAVING bool_and(coalesce(list_contains(accepts, CASE
    WHEN own_number < number OR own_text < text THEN -1
    WHEN own_number = number OR own_text = text THEN 0
    WHEN own_number > number OR own_text > text THEN 1
END), false))
