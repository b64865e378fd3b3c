-- Source lines against filled values per report section.
-- uses: metric_report_build
WITH sources AS (
    SELECT report_id, 'Network Summary' AS section, count(*) FILTER (is_network) AS source_rows
    FROM report_lines GROUP BY report_id
    UNION ALL
    SELECT report_id, 'Top 20 Sites', count(*) FILTER (grain = 'site') FROM report_lines GROUP BY report_id
)
SELECT report_id, section, source_rows, count(*) FILTER (value <> 0) AS filled_values,
       source_rows > 0 AND filled_values = 0 AS warning
FROM sources LEFT JOIN metric_report_build USING (report_id, section)
GROUP BY report_id, section, source_rows
