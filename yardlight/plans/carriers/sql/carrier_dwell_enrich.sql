-- The enriched loads of the raw table as the warehouse holds it.
-- uses: enriched_loads
SELECT * EXCLUDE (inserted) FROM enriched_loads WHERE NOT inserted
