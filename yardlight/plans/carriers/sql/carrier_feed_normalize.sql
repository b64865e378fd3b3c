-- Every data line as a load record.
-- uses: carrier_feed_read
WITH cleaned AS (
    SELECT *,
           list_transform([load_text, trailer_text, origin_text, destination_text, next_stop_text],
               lambda text: regexp_replace(ifnull(text, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS stripped,
           list_transform([pickup_text, delivery_text], lambda text: CASE
               WHEN carrier_code = 'CARRIER_A' AND text SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(text, '%m/%d/%Y')
               WHEN carrier_code = 'CARRIER_B' AND text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(text, '%Y-%m-%d')
               WHEN carrier_code = 'CARRIER_C' AND text SIMILAR TO '\d\d?-[A-Za-z]{3}-\d\d'
                   THEN try_strptime(text, '%d-%b-%y')
               WHEN carrier_code = 'CARRIER_D' AND text SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'
                   THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
           END::DATE) AS dates
    FROM carrier_feed_read JOIN feed_files USING (file_id)
)
SELECT file_id, line_no, stripped[1] AS load_id, carrier_code, stripped[2] AS trailer_id,
       nullif(upper(left(stripped[3], 4)), '') AS origin_facility,
       nullif(upper(left(stripped[4], 4)), '') AS raw_destination,
       nullif(upper(left(stripped[5], 4)), '') AS next_facility,
       dates[1] AS pickup_date, dates[2] AS delivery_date,
       if(next_run_text IS NULL, 'AT_DESTINATION', 'IN_TRANSIT') AS current_stage, landed_at::DATE AS load_date,
       list_count(dates) < list_count([pickup_text, delivery_text]) AS rejected
FROM cleaned
