-- Visits without check-out per facility.
-- uses: gate_stays
SELECT facility_code, count(*) FILTER (NOT stale) AS open_visits, count(*) FILTER (stale) AS stale_visits,
       min(checkin_time) FILTER (NOT stale) AS oldest_checkin
FROM gate_stays
WHERE facility_code IS NOT NULL AND checkout_time IS NULL
GROUP BY ALL
