-- uses: beta_log
SELECT before + 1 AS first_missing, seq - 1 AS last_missing, seq - before - 1 AS missing
FROM (SELECT seq, lag(seq) OVER (ORDER BY seq) AS before FROM beta_log)
WHERE seq - before > 1
