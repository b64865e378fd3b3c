-- Cases at the start and end of every shift, and opened and resolved in it.
-- uses: case_open_intervals
WITH shifts AS (
    SELECT starts, starts + INTERVAL 12 HOUR AS ends
    FROM generate_series(TIMESTAMP '2025-12-15 06:00:00', TIMESTAMP '2026-03-12 06:00:00', INTERVAL 1 DAY) days(starts)
), figures AS (
    SELECT starts::DATE AS report_date,
           [count(*) FILTER (opened_at <= starts), count(*) FILTER (opened_at > starts),
            count(*) FILTER (closed_at <= ends), count(*) FILTER (closed_at > ends)] AS counts
    FROM shifts
    LEFT JOIN (SELECT opened_at, ifnull(resolved_at, TIMESTAMP 'infinity') AS closed_at FROM case_open_intervals)
           ON opened_at <= ends AND closed_at > starts
    GROUP BY starts
)
SELECT report_date, 'Cases' AS section, unnest(['SOS', 'New', 'Resolved', 'EOS']) AS metric, unnest(counts) AS value
FROM figures
