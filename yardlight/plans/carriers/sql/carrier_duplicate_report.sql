-- Repeated and conflicting load reports per carrier and day.
WITH identities AS (
    SELECT carrier_code, load_date, count(*) AS reports, count(DISTINCT report) AS variants
    FROM carrier_dwell_raw AS report
    GROUP BY carrier_code, load_date, load_id, trailer_id
)
SELECT carrier_code, load_date, sum(reports)::BIGINT AS total_rows, count(*) AS loads,
       sum(reports - variants)::BIGINT AS copied_rows, count(*) FILTER (variants > 1) AS conflicting_loads
FROM identities
GROUP BY ALL
