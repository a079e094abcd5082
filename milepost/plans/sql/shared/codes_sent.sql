SELECT DISTINCT vin, code FROM (SELECT vin, unnest(obd_codes) AS code FROM pings) WHERE code <> ''
