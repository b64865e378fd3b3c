-- The lines of each report's newest export, with their numbers read.
WITH parsed AS (
    SELECT *, list_transform([year, week, site_rank, avg_metric, item_count], lambda text: if(
               trim(text, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(text AS DOUBLE)),
               try_cast(text AS DOUBLE), NULL)) AS numbers
    FROM metric_rows
    QUALIFY export_no = max(export_no) OVER (PARTITION BY report_id)
)
SELECT report_id, line_no, lower(grain) AS grain, node, facility_type,
       if(numbers[1] % 1 = 0, try_cast(numbers[1] AS INTEGER), NULL) AS year,
       if(numbers[2] % 1 = 0, try_cast(numbers[2] AS INTEGER), NULL) AS week,
       numbers[3] AS site_rank, ifnull(numbers[4], 0) AS avg_metric, ifnull(numbers[5], 0) AS item_count,
       lower(parsed.grain) = 'network' AND lower(node) = 'overall' AS is_network
FROM parsed
