-- uses: beta_log
SELECT
    page_no,
    lag(max(seq), 1, -1) OVER (ORDER BY page_no) AS since_seq,
    min(seq) AS lowest_seq,
    max(seq) AS highest_seq,
    count(*)::INT AS pings
FROM (SELECT seq, (row_number() OVER (ORDER BY seq) + 199) // 200 AS page_no FROM beta_log)
GROUP BY page_no
