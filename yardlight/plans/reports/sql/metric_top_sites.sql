-- The twenty largest sites of every period.
-- uses: report_periods
SELECT report_id, year, week,
       (row_number() OVER (PARTITION BY report_id, year, week ORDER BY sum(l.item_count) DESC, node))::INTEGER AS position,
       node, sum(l.item_count) AS item_count, sum(l.item_count) / nullif(network_items, 0) AS share
FROM report_lines l JOIN report_periods USING (report_id, year, week)
WHERE grain = 'site' AND node IS NOT NULL
GROUP BY report_id, year, week, node, network_items
QUALIFY position <= 20
