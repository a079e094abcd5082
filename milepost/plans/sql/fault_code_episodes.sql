WITH reports AS (
    SELECT
        *,
        row_number() OVER history AS report_no,
        lead(ping_time) OVER history AS next_time
    FROM (
        SELECT * FROM pings
        WHERE ping_time IS NOT NULL AND obd_codes IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vin, ping_time ORDER BY journal_no) = 1
    )
    WINDOW history AS (PARTITION BY vin ORDER BY ping_time)
)
SELECT
    vin,
    code,
    min(ping_time) AS raised_at,
    arg_max_null(next_time, ping_time) AS cleared_at,
    count(*) AS reports
FROM (
    SELECT *, report_no - row_number() OVER (PARTITION BY vin, code ORDER BY ping_time) AS run
    FROM (SELECT *, unnest(list_distinct(obd_codes)) AS code FROM reports)
    WHERE code <> ''
)
GROUP BY vin, code, run
