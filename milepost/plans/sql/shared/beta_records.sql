-- Every beta element with its well-typed members, and element -1 for an unreadable page.
SELECT
    'beta' AS feed,
    poll_id AS record_id,
    if(is_array, place - 1, -1)::INT AS element_no,
    coalesce(json_type(doc) = 'OBJECT', false) AS has_shape,
    if(json_type(doc, '$.vin') = 'VARCHAR', doc ->> '$.vin', NULL) AS vin,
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
    END AS obd_codes
FROM (
    SELECT poll_id, is_array, unnest(items) AS doc, generate_subscripts(items, 1) AS place
    FROM (
        SELECT
            poll_id,
            if(json_valid(body), json_type(body) = 'ARRAY', false) AS is_array,
            json_extract(if(is_array, body, '[null]'), '$[*]') AS items
        FROM beta_pages
    )
)
