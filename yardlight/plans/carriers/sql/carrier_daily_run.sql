-- Today's blank destinations per carrier after consolidation and enrichment.
-- uses: enriched_loads
SELECT carrier_code, count(*) AS total_rows, count(*) - count(destination_facility) AS blanks,
       ifnull(any_value(f.threshold), 50) AS threshold, blanks > ifnull(any_value(f.threshold), 50) AS alert
FROM enriched_loads LEFT JOIN feed_formats f USING (carrier_code)
WHERE load_date = DATE '2026-03-12'
GROUP BY carrier_code
