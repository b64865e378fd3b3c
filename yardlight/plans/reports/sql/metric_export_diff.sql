-- The values that differ between each report's two newest exports.
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY report_id ORDER BY export_no DESC) AS age
    FROM metric_rows
    QUALIFY line_no = min(line_no) OVER (PARTITION BY report_id, export_no, year, week, grain, node)
), cells AS (
    SELECT *, unnest(['facility_type', 'site_rank', 'is_top_20', 'avg_metric', 'item_count']) AS column_name,
           unnest([facility_type, site_rank, is_top_20, avg_metric, item_count]) AS text
    FROM aged
    WHERE age <= 2 AND report_id IN (SELECT report_id FROM aged WHERE age = 2)
), pairs AS (
    SELECT report_id, year, week, grain, node, column_name,
           max(text) FILTER (age = 2) AS old_value, max(text) FILTER (age = 1) AS new_value,
           list(try_cast(text AS DOUBLE)) FILTER (
               trim(text, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(text AS DOUBLE))
           ) AS numbers
    FROM cells
    GROUP BY ALL
)
SELECT report_id, year, week, grain, node, column_name,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'modified' END AS change_type,
       old_value, new_value
FROM pairs
WHERE if(len(numbers) = 2, abs(numbers[1] - numbers[2]) > 1e-9, old_value IS DISTINCT FROM new_value)
