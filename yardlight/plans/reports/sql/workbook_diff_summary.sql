-- The changes of every workbook, counted.
-- uses: workbook_cell_diff
SELECT workbook_id, count(cell) AS total_changes, count(DISTINCT sheet_name) AS sheets_affected,
       count(*) FILTER (change_type = 'added') AS added, count(*) FILTER (change_type = 'modified') AS modified,
       count(*) FILTER (change_type = 'removed') AS removed
FROM (SELECT DISTINCT workbook_id FROM workbook_cells) LEFT JOIN workbook_cell_diff USING (workbook_id)
GROUP BY ALL
