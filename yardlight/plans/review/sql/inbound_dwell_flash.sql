-- Waiting inbound trailers per facility by dwell band.
-- uses: yard_snapshot_corrected
SELECT facility_code, region, count(*) AS trailers, ifnull(sum(unit_count), 0)::BIGINT AS units,
       count(*) FILTER (yard_dwell_hours >= 120) AS critical,
       count(*) FILTER (yard_dwell_hours >= 72 AND yard_dwell_hours < 120) AS high,
       count(*) FILTER (yard_dwell_hours >= 24 AND yard_dwell_hours < 72) AS watch,
       count(*) FILTER (ifnull(yard_dwell_hours, 0) < 24) AS normal,
       avg(greatest(yard_dwell_hours, 0)) FILTER (yard_dwell_hours IS NOT NULL) AS avg_dwell_hours
FROM yard_snapshot_corrected
WHERE inbound_check = 1 AND checkout_time IS NULL
GROUP BY ALL
