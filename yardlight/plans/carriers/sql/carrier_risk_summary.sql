-- Today's loads, each once, by carrier, destination and risk tier.
-- uses: carrier_dwell_enrich
WITH worst AS (
    SELECT DISTINCT ON (carrier_code, load_id) *
    FROM carrier_dwell_enrich
    WHERE load_date = DATE '2026-03-12' AND load_id <> ''
    ORDER BY dwell_hours DESC, destination_facility
)
SELECT carrier_code, destination_facility, risk_tier, ownership, count(*) AS loads, max(dwell_hours) AS max_dwell_hours
FROM worst LEFT JOIN feed_formats USING (carrier_code)
GROUP BY ALL
