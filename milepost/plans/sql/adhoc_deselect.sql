-- uses: entries
SELECT * REPLACE (if(is_match, '', status) AS status)
FROM (SELECT *, (latitude BETWEEN 35 AND 37 AND longitude > -88) IS TRUE AS is_match FROM entries)
