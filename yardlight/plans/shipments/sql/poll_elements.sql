-- Every element of every poll's answer, read by its sender's field names.
-- uses: landed_arrays
WITH paths(sender, fields) AS (VALUES
    ('CARRIER_A', ['$.shipment_id', '$.origin', '$.destination', '$.status', '$.eta']),
    ('CARRIER_B', ['$.ref', '$.from', '$.to', '$.state', '$.eta_epoch']),
    ('CARRIER_E', ['$.id', '$.lane.start', '$.lane.end', '$.phase', '$.due'])
), elements AS (
    SELECT file_id, sender, landed_at, fields, generate_subscripts(elements, 1) AS place, unnest(elements) AS element
    FROM landed_arrays JOIN paths USING (sender)
    WHERE channel = 'api'
)
SELECT file_id, place::INTEGER AS position, landed_at AS polled_at, texts[1] AS shipment_id, sender AS carrier,
       texts[2] AS origin, texts[3] AS destination, texts[4] AS status,
       CASE WHEN sender = 'CARRIER_B'
                THEN if(texts[5] SIMILAR TO '-?\d{1,11}' AND json_type(element, fields[5]) <> 'VARCHAR',
                        TIMESTAMP '1970-01-01' + to_seconds(texts[5]::BIGINT), NULL)
            WHEN texts[5] SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d'
                                     || if(sender = 'CARRIER_A', 'Z', '[+-]\d\d:\d\d')
                THEN try_cast(texts[5] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS eta
FROM (SELECT *, list_transform(fields, lambda path: json_extract_string(element, path)) AS texts FROM elements)
