-- The carriers' days without rows, and what the landing zone has for them.
-- uses: carrier_feed_consolidate
WITH gaps AS (
    SELECT carrier_code, unnest(generate_series(DATE '2025-12-15', DATE '2026-03-12', INTERVAL 1 DAY))::DATE AS load_date
    FROM feed_formats
    EXCEPT
    SELECT carrier_code, load_date FROM carrier_dwell_raw
), counted AS (
    SELECT *,
           (SELECT count(*) FROM feed_files WHERE sender = g.carrier_code AND landed_at::DATE = g.load_date)
               AS files_landed,
           (SELECT count(*) FROM carrier_feed_consolidate c
            WHERE inserted AND c.carrier_code = g.carrier_code AND c.load_date = g.load_date) AS rows_loaded
    FROM gaps g
)
SELECT *, if(rows_loaded > 0, 'backfilled', 'no_data') AS outcome FROM counted
