-- The eight text fields of every data line.
-- uses: feed_files
WITH lines AS (
    SELECT file_id, line_no, sender AS carrier_code,
           list_transform(names, lambda name: nullif(fields[list_position(header, name)], '')) AS texts
    FROM feed_files JOIN delimited_lines USING (file_id)
    WHERE line_no > header_no
)
SELECT file_id, line_no, carrier_code, texts[1] AS load_text, texts[2] AS trailer_text, texts[3] AS origin_text,
       texts[4] AS destination_text, texts[5] AS pickup_text, texts[6] AS next_run_text, texts[7] AS delivery_text,
       texts[8] AS next_stop_text
FROM lines
