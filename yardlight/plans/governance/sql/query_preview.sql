-- The preview of the gate events counted per facility and type.
SELECT (row_number() OVER (ORDER BY count(*) DESC, facility_code, event_type))::INTEGER AS position,
       facility_code, event_type, count(*) AS events, count(*) OVER () AS total_rows,
       'facility_code,event_type,events' AS column_names
FROM yard_gate_events
GROUP BY facility_code, event_type
QUALIFY position <= 20
