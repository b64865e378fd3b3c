-- Missing columns and data rows of every upload.
-- uses: delimited_lines
WITH uploads AS (
    SELECT file_id, ifnull(any_value(fields) FILTER (line_no = 1), []) AS header, count(*) FILTER (line_no > 1) AS data_rows
    FROM landed_files LEFT JOIN delimited_lines USING (file_id, channel)
    WHERE channel = 'metric'
    GROUP BY file_id
), checked AS (
    SELECT *, list_filter(
               ['week', 'year', 'grain', 'node', 'avg_metric', 'item_count', 'site_rank', 'is_top_20', 'facility_type'],
               lambda name: name NOT IN header) AS missing
    FROM uploads
)
SELECT file_id, CASE WHEN len(missing) > 0 THEN 'schema_error' WHEN data_rows = 0 THEN 'no_data' ELSE 'ok' END AS status,
       ifnull(array_to_string(missing, ','), '') AS missing_columns, data_rows
FROM checked
