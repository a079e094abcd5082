-- uses: entries
SELECT * REPLACE (if(is_match, 'SELECTED', status) AS status)
FROM (
    SELECT *, (latitude BETWEEN 35 AND 37 AND longitude BETWEEN -84 AND -80) IS TRUE AS is_match
    FROM entries
)
