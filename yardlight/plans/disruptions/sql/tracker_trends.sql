-- Each figure's change from one day and one week before.
-- uses: shift_tracker_append
WITH totals AS (
    SELECT sender, section, metric, report_date, sum(value)::BIGINT AS total
    FROM shift_tracker_append
    WHERE report_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, max(total) OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS day_ago,
           max(total) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS week_ago
    FROM totals
    WINDOW series AS (PARTITION BY sender, section, metric ORDER BY report_date)
)
SELECT * EXCLUDE (day_ago, week_ago), total - day_ago AS day_change, total - week_ago AS week_change,
       day_change / nullif(day_ago, 0) AS day_change_ratio, week_change / nullif(week_ago, 0) AS week_change_ratio
FROM compared
