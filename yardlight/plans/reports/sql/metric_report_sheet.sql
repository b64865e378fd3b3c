-- The filled cells of each report's sheet: periods from column C, the network in row 4, the sites from row 16.
-- uses: metric_report_build
WITH placed AS (
    SELECT *, if(section = 'Network Summary', 4, 15 + position) AS row_no,
           (2 + dense_rank() OVER (PARTITION BY report_id ORDER BY year, week))::INTEGER AS col_no
    FROM metric_report_build
), cells (report_id, row_no, col_no, role, cell_text, cell_number) AS (
    SELECT report_id, 1, col_no, 'period_key', year || '-' || week, NULL::DOUBLE FROM placed
    UNION SELECT report_id, 2, col_no, 'header', header, NULL FROM placed
    UNION SELECT report_id, row_no, 2, 'label', label, NULL FROM placed
    UNION SELECT report_id, row_no, 26, 'key', node, NULL FROM placed WHERE section = 'Top 20 Sites'
    UNION SELECT report_id, row_no, col_no, 'value', NULL, value FROM placed WHERE value IS NOT NULL
)
SELECT *, chr(64 + col_no) || row_no AS cell FROM cells
