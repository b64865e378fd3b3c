-- The typed cells of every upload.
-- uses: delimited_lines
WITH data AS (
    SELECT d.file_id, row_number() OVER (PARTITION BY d.file_id ORDER BY d.line_no) + 1 AS row_no, d.fields,
           h.fields AS header
    FROM delimited_lines d JOIN delimited_lines h ON h.file_id = d.file_id AND h.line_no = 1
    WHERE d.channel = 'metric' AND d.line_no > 1
)
SELECT file_id, row_no::INTEGER AS row_no, place::INTEGER AS col_no, header[place] AS column_name,
       nullif(fields[place], '') AS cell_text,
       if(trim(cell_text, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(cell_text AS DOUBLE)),
          try_cast(cell_text AS DOUBLE), NULL) AS cell_number,
       CASE WHEN cell_text IS NULL THEN 'empty' WHEN cell_number IS NULL THEN 'text'
            WHEN cell_number = floor(cell_number) THEN 'int' ELSE 'float' END AS cell_kind
FROM (SELECT *, generate_subscripts(header, 1) AS place FROM data)
