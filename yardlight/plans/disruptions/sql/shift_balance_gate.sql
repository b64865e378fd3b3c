-- The figures and the outcome of every shift report.
-- uses: shift_entries
WITH figures AS (
    SELECT f.file_id, any_value(len(elements)) AS row_count, count(*) FILTER (well_formed) AS good_rows,
           arg_max(value, position) FILTER (own AND metric = 'SOS') AS sos,
           arg_max(value, position) FILTER (own AND metric = 'New') AS new_cases,
           arg_max(value, position) FILTER (own AND metric = 'Resolved') AS resolved,
           arg_max(value, position) FILTER (own AND metric = 'EOS') AS eos
    FROM (SELECT *, section = 'Cases' AND report_date = landed_at::DATE AND value IS NOT NULL AS own
          FROM landed_arrays LEFT JOIN shift_entries USING (file_id, sender)) f
    WHERE channel = 'shift'
    GROUP BY ALL
)
SELECT file_id, if(row_count = good_rows, COLUMNS('^(sos|new_cases|resolved|eos)$'), NULL) AS "\1",
       CASE WHEN row_count IS DISTINCT FROM good_rows THEN 'unreadable'
            WHEN row_count = 0 THEN 'empty'
            WHEN sos + new_cases + resolved + eos IS NULL THEN 'incomplete'
            WHEN sos + new_cases - resolved = eos THEN 'balanced'
            ELSE 'unbalanced' END AS outcome
FROM figures
