-- uses: entries
SELECT
    vin,
    latitude,
    longitude,
    CASE coalesce(status, '')
        WHEN '' THEN 'blue' WHEN 'CRASHED' THEN 'red' WHEN 'SELECTED' THEN 'green' ELSE 'yellow'
    END AS colour,
    if(colour IN ('blue', 'green'), 6, 10) AS dot_size
FROM entries
