-- Trailers on site, arriving and leaving per facility and shift.
-- uses: countable_stays
WITH shifts AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2025-12-15 06:00:00', TIMESTAMP '2026-03-12 06:00:00', INTERVAL 1 DAY))
               AS starts
    FROM countable_stays
)
SELECT facility_code, starts::DATE AS report_date,
       count(*) FILTER (checkin_time <= starts AND left_at > starts) AS sos,
       count(*) FILTER (checkin_time > starts AND checkin_time <= ends) AS arrived,
       count(*) FILTER (left_at > starts AND left_at <= ends) AS departed,
       count(*) FILTER (checkin_time <= ends AND left_at > ends) AS eos
FROM (SELECT *, starts + INTERVAL 12 HOUR AS ends FROM shifts)
GROUP BY ALL
