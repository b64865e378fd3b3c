-- The alerts once all events have arrived and the clock has run out.
WITH accepted AS (
    FROM yard_gate_events WHERE equipment_visit_id IS NOT NULL AND received_at <= event_time + INTERVAL 8 DAY
), tiers AS (
    SELECT equipment_visit_id, unnest(['Watch', 'High', 'Critical']) AS risk_tier, min(event_time) AS checkin_time,
           min(event_time) + to_hours(unnest([24, 72, 120])) AS reached_at
    FROM accepted
    WHERE event_type = 'CHECK_IN'
    GROUP BY equipment_visit_id
)
FROM tiers t
WHERE reached_at <= TIMESTAMP '2026-03-12 20:30:00' AND NOT EXISTS (
    FROM accepted e
    WHERE e.equipment_visit_id = t.equipment_visit_id AND event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')
      AND event_time >= checkin_time AND event_time < reached_at
)
