-- Every period of every report with its network totals, numbered from the latest.
-- uses: report_lines
SELECT report_id, year, week, 'WK' || week AS header,
       row_number() OVER (PARTITION BY report_id ORDER BY year DESC, week DESC) AS recency,
       ifnull(sum(avg_metric) FILTER (is_network), 0) AS network_metric,
       ifnull(sum(item_count) FILTER (is_network), 0) AS network_items
FROM report_lines
WHERE year IS NOT NULL AND week IS NOT NULL
GROUP BY report_id, year, week
