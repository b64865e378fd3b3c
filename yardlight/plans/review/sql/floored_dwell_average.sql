-- Plain and floored mean dwell per facility.
-- uses: gate_stays
SELECT facility_code, count(*) AS visits, count(*) FILTER (hours < 0) AS negative_visits, avg(hours) AS plain_avg_hours,
       avg(greatest(ifnull(hours, 0), 0)) AS floored_avg_hours,
       avg(greatest(hours, 0)) FILTER (hours IS NOT NULL) AS floored_known_avg_hours
FROM gate_stays
WHERE facility_code IS NOT NULL
GROUP BY ALL
