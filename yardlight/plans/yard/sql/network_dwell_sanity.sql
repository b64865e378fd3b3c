-- The network's mean inbound dwell in days.
-- uses: yard_snapshot_publish
SELECT round(sum(round(yard_dwell_hours * 100)) / (count(*) * 24)) / 100 AS avg_dwell_days,
       count(*) AS trailer_count,
       ifnull(avg_dwell_days NOT BETWEEN 1.5 AND 4, true) AS investigate
FROM yard_snapshot_publish
WHERE inbound_check = 1 AND yard_dwell_hours > 0
