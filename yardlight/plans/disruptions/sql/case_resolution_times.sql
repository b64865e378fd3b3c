-- The length of cases' open periods per queue and week of opening.
-- uses: case_open_intervals
SELECT queue_name, date_trunc('week', opened_at)::DATE AS week_start, count(*) AS opened,
       count(*) FILTER (interval_no > 1) AS reopened, count(*) FILTER (resolved_at IS NULL) AS still_open,
       avg(hours) AS avg_hours_to_resolve, max(hours) AS max_hours_to_resolve
FROM (SELECT *, (epoch_us(resolved_at) - epoch_us(opened_at)) / 3.6e9 AS hours FROM case_open_intervals)
GROUP BY ALL
