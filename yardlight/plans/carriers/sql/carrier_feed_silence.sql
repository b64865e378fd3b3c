-- Days since each configured carrier last sent loads.
-- uses: feed_formats
SELECT carrier_code, max(load_date) FILTER (load_date <= DATE '2026-03-12') AS last_load_date,
       (DATE '2026-03-12' - last_load_date)::INTEGER AS days_silent, ifnull(days_silent > 2, true) AS alert
FROM feed_formats LEFT JOIN carrier_dwell_raw USING (carrier_code)
GROUP BY carrier_code
