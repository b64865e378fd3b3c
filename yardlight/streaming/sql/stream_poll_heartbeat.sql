-- The runs of silent hours once all polls have arrived and the clock has run out.
WITH heard AS (
    SELECT DISTINCT sender AS carrier, date_trunc('hour', landed_at) AS hour FROM landed_files WHERE channel = 'api'
), silent AS (
    SELECT carrier, unnest(generate_series(min(hour), TIMESTAMP '2026-03-12 19:00:00', INTERVAL 1 HOUR)) AS hour
    FROM heard
    GROUP BY carrier
    EXCEPT
    FROM heard
), runs AS (
    SELECT carrier, min(hour) AS silent_from, count(*) AS silent_hours
    FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY carrier ORDER BY hour)) AS run FROM silent)
    GROUP BY carrier, run
)
SELECT *, NOT EXISTS (FROM heard h WHERE h.carrier = r.carrier AND h.hour > silent_from) AS ongoing FROM runs r
