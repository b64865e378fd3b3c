-- Every metric by grain and node with the last six periods as columns.
-- uses: report_periods
WITH shown AS (
    SELECT report_id, year, week, row_number() OVER (PARTITION BY report_id ORDER BY year, week) AS slot, header
    FROM report_periods
    WHERE recency <= 6
), layouts AS (
    SELECT report_id, count(*) AS slots, string_agg(header, ',' ORDER BY slot) AS headers FROM shown GROUP BY ALL
), amounts AS (
    SELECT *, unnest(['avg_metric', 'item_count']) AS metric, unnest([avg_metric, item_count]) AS amount
    FROM report_lines JOIN shown USING (report_id, year, week) JOIN layouts USING (report_id)
    WHERE grain IS NOT NULL AND node IS NOT NULL
)
SELECT report_id, grain, node, metric, headers,
       sum(if(slot = 1, amount, 0)) FILTER (slots >= 1) AS period_1,
       sum(if(slot = 2, amount, 0)) FILTER (slots >= 2) AS period_2,
       sum(if(slot = 3, amount, 0)) FILTER (slots >= 3) AS period_3,
       sum(if(slot = 4, amount, 0)) FILTER (slots >= 4) AS period_4,
       sum(if(slot = 5, amount, 0)) FILTER (slots >= 5) AS period_5,
       sum(if(slot = 6, amount, 0)) FILTER (slots >= 6) AS period_6
FROM amounts
GROUP BY ALL
