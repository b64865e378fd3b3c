-- The carrier files with their header, if any, and whether they are the first of their name.
-- uses: delimited_lines
WITH files AS (
    SELECT file_id, sender, landed_at, names,
           row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1 AS is_first
    FROM landed_files LEFT JOIN feed_formats ON carrier_code = sender
    WHERE channel = 'feed'
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS header
    FROM files JOIN delimited_lines USING (file_id)
    WHERE list_contains(fields, names[1])
    GROUP BY file_id
)
FROM files LEFT JOIN headers USING (file_id)
