-- The data rows of the dashboard files, with their cells as text and as numbers.
-- uses: dashboard_files
SELECT *, json_extract_string(cells, '$[*]') AS texts,
       list_transform(texts, lambda text: if(
           trim(text, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', try_cast(text AS DOUBLE), NULL)) AS numbers
FROM (SELECT file_id, sender, json_extract_string(rows[1], '$[*]') AS header,
             generate_subscripts(rows, 1) AS row_no, unnest(rows) AS cells
      FROM dashboard_files)
WHERE row_no > 1
