-- Blank destinations per carrier and day.
-- uses: feed_formats
WITH loads AS (
    SELECT *, raw_destination IS NULL AND next_facility IS NULL
              AND NOT EXISTS (FROM load_summary WHERE shipment_id = load_id AND final_destination IS NOT NULL) AS blank
    FROM carrier_dwell_raw
)
SELECT carrier_code, load_date, count(*) AS total_rows,
       count(*) FILTER (blank AND current_stage = 'IN_TRANSIT') AS structural_blanks,
       count(*) FILTER (blank AND current_stage IS DISTINCT FROM 'IN_TRANSIT') AS unexpected_blanks,
       count(*) FILTER (blank) / count(*) AS blank_rate,
       count(*) FILTER (blank) > ifnull(any_value(threshold), 50) AS alert
FROM loads LEFT JOIN feed_formats USING (carrier_code)
GROUP BY ALL
