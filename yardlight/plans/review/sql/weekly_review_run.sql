-- The network's dwell and the leading sites' shares of its volume in the last six weeks.
-- uses: weekly_metric_cube, facility_dimension
WITH periods AS (
    SELECT year, week, 'WK' || week AS header, avg_metric, item_count AS network_count
    FROM weekly_metric_cube
    WHERE grain = 'network'
    ORDER BY year DESC, week DESC
    LIMIT 6
), leaders AS (
    SELECT site_rank, node,
           concat(node, ' | ', (SELECT min(facility_type) FROM facility_dimension WHERE facility_code = node)) AS label
    FROM weekly_metric_cube
    WHERE site_rank <= 20 AND year * 100 + week = (SELECT max(year * 100 + week) FROM periods)
)
SELECT 'Network Summary' AS section, 0 AS position, year, week, header, 'Overall' AS node, 'Overall' AS label,
       avg_metric AS value
FROM periods
UNION ALL
SELECT 'Top 20 Sites', leaders.site_rank, periods.year, periods.week, header, leaders.node, label,
       ifnull(site.item_count, 0) / network_count
FROM leaders CROSS JOIN periods
LEFT JOIN weekly_metric_cube site
     ON site.grain = 'site' AND site.node = leaders.node AND site.year = periods.year AND site.week = periods.week
