-- Finished stays and their floored dwell per week, site and network.
-- uses: gate_stays
WITH finished AS (
    SELECT isoyear(checkout_time)::INTEGER AS year, week(checkout_time)::INTEGER AS week, facility_code,
           greatest(hours, 0) / 24 AS days
    FROM gate_stays
    WHERE facility_code IS NOT NULL AND checkout_time IS NOT NULL AND NOT stale
)
SELECT year, week, 'site' AS grain, facility_code AS node,
       (row_number() OVER (PARTITION BY year, week ORDER BY count(*) DESC, facility_code))::INTEGER AS site_rank,
       if(site_rank <= 20, 1, 0) AS is_top_20, avg(days) AS avg_metric, count(*) AS item_count
FROM finished
GROUP BY year, week, facility_code
UNION ALL
SELECT year, week, 'network', 'Overall', NULL, NULL, avg(days), count(*) FROM finished GROUP BY year, week
