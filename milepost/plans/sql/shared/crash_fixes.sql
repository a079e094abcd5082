-- Each vehicle's earliest fix with the airbag code.
-- uses: fixes
SELECT * FROM fixes
WHERE list_contains(obd_codes, 'B0001')
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ping_time) = 1
