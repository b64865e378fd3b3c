-- The network row and the top sites' shares over the last six periods.
-- uses: report_periods
WITH leaders AS (
    SELECT DISTINCT ON (report_id, site_rank) report_id, site_rank::INTEGER AS position, node,
           node || ' | ' || ifnull(facility_type, '') AS label
    FROM report_lines JOIN report_periods USING (report_id, year, week)
    WHERE recency = 1 AND grain = 'site' AND node IS NOT NULL AND site_rank BETWEEN 1 AND 20 AND site_rank % 1 = 0
    ORDER BY line_no
), sites AS (
    SELECT report_id, year, week, node, sum(item_count) AS items FROM report_lines WHERE grain = 'site' GROUP BY ALL
)
SELECT report_id, 'Network Summary' AS section, 0 AS position, year, week, header, 'Overall' AS node,
       'Overall' AS label, network_metric AS value
FROM report_periods
WHERE recency <= 6
UNION ALL
SELECT report_id, 'Top 20 Sites', position, year, week, header, node, label, ifnull(items, 0) / nullif(network_items, 0)
FROM leaders JOIN report_periods USING (report_id) LEFT JOIN sites USING (report_id, year, week, node)
WHERE recency <= 6
