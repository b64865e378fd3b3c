-- The shares of positions matched by appointment id, by trailer, or not at all.
-- uses: yard_latest_positions, trailer_fallback_appointment
WITH matched AS (
    SELECT CASE WHEN appointment_id IN (SELECT appointment_id FROM inbound_appointments) THEN 'primary'
                WHEN appointment_id IS NULL AND trailer_id IN (SELECT trailer_id FROM trailer_fallback_appointment)
                    THEN 'fallback'
                ELSE 'none' END AS way
    FROM yard_latest_positions
)
SELECT match_type, count(way) AS trailers, count(way) / nullif((SELECT count(*) FROM matched), 0) AS share
FROM (VALUES ('primary'), ('fallback'), ('none')) ways(match_type)
LEFT JOIN matched ON way = match_type
GROUP BY match_type
