-- From opening to closing trailers per facility and week.
-- uses: countable_stays
WITH weeks AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-12-15', TIMESTAMP '2026-03-09', INTERVAL 7 DAY)) AS starts
    FROM countable_stays
)
SELECT facility_code, starts::DATE AS week_start,
       count(*) FILTER (checkin_time < starts AND left_at >= starts) AS opening,
       count(*) FILTER (checkin_time >= starts AND checkin_time < ends) AS arrived,
       count(*) FILTER (left_at >= starts AND left_at < ends) AS departed,
       count(*) FILTER (checkin_time < ends AND left_at >= ends) AS closing
FROM (SELECT *, starts + INTERVAL 7 DAY AS ends FROM weeks)
GROUP BY ALL
