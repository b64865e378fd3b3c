-- The raw load table after consolidation.
-- uses: new_loads
SELECT *, false AS inserted FROM carrier_dwell_raw
UNION ALL
SELECT * EXCLUDE (file_id), true
FROM new_loads ANTI JOIN carrier_dwell_raw USING (carrier_code, load_id, trailer_id, load_date)
