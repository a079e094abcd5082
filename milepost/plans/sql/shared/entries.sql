-- The saved documents' well-typed fields.
SELECT
    vin,
    latitude,
    longitude,
    CASE
        WHEN seconds::DOUBLE BETWEEN 0 AND 4e9
        THEN make_timestamptz((try_cast(seconds AS DECIMAL(24, 6)) * 1000000)::BIGINT)
    END AS ping_time,
    seq,
    obd_codes,
    status,
    note
FROM (
    SELECT
        vin,
        if(
            json_type(doc, '$.latitude') SIMILAR TO 'U?BIGINT|DOUBLE', doc ->> '$.latitude', NULL
        )::DOUBLE AS latitude,
        if(
            json_type(doc, '$.longitude') SIMILAR TO 'U?BIGINT|DOUBLE', doc ->> '$.longitude', NULL
        )::DOUBLE AS longitude,
        if(
            json_type(doc, '$.time') SIMILAR TO 'U?BIGINT|DOUBLE', doc ->> '$.time', NULL
        ) AS seconds,
        try_cast(
            if(json_type(doc, '$.sequence') LIKE '%BIGINT', doc ->> '$.sequence', NULL) AS BIGINT
        ) AS seq,
        CASE
            WHEN json_type(doc, '$.obd_codes') = 'ARRAY'
                AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.obd_codes[*]'))
            THEN doc ->> '$.obd_codes[*]'
        END AS obd_codes,
        if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
        if(json_type(doc, '$.note') = 'VARCHAR', doc ->> '$.note', NULL) AS note
    FROM (SELECT vin, if(json_valid(doc), doc, '{}') AS doc FROM vehicle_entries)
)
