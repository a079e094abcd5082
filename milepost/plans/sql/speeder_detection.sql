-- uses: on_time/fixes, speeds, entries
SELECT
    vin,
    window_end,
    speed_mps,
    coalesce(lag(new_status) OVER (PARTITION BY vin ORDER BY window_end), status, '') AS old_status,
    new_status
FROM (SELECT *, if(speed_mps > 33.528, 'SPEEDING', '') AS new_status FROM speeds WHERE fixes > 1)
LEFT JOIN entries USING (vin)
WHERE status IS DISTINCT FROM 'CRASHED'
QUALIFY old_status <> new_status
