-- The changed cells and sheets of every workbook.
WITH RECURSIVE sheets AS (
    SELECT workbook_id, sheet_name, bool_or(edition = 'old') AS in_old, bool_or(edition = 'new') AS in_new
    FROM workbook_cells
    GROUP BY ALL
), cells AS (
    SELECT workbook_id, sheet_name, row_no, col_no,
           max(cell_text) FILTER (edition = 'old') AS old_value, max(cell_text) FILTER (edition = 'new') AS new_value,
           abs(max(cell_number) FILTER (edition = 'old') - max(cell_number) FILTER (edition = 'new')) AS distance
    FROM workbook_cells
    WHERE cell_text IS NOT NULL
    GROUP BY ALL
), spelled(col_no, rest, letters) AS (
    SELECT DISTINCT col_no, col_no, '' FROM cells
    UNION ALL
    SELECT col_no, (rest - 1) // 26, chr((65 + (rest - 1) % 26)::INTEGER) || letters FROM spelled WHERE rest > 0
)
SELECT workbook_id, sheet_name, letters || row_no AS cell,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
       old_value, new_value
FROM cells JOIN sheets USING (workbook_id, sheet_name) JOIN spelled USING (col_no)
WHERE in_old AND in_new AND rest = 0
  AND ifnull(distance > 1e-9 AND NOT isnan(distance), old_value IS DISTINCT FROM new_value)
UNION ALL
SELECT workbook_id, sheet_name, 'SHEET', if(in_new, 'added', 'removed'), NULL, NULL FROM sheets WHERE in_old <> in_new
