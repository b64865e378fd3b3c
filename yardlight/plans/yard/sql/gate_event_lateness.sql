-- Gate events per day of receipt and band of delay.
SELECT received_at::DATE AS received_date, count(*) AS events,
       count(*) FILTER (hours <= 1) AS within_hour,
       count(*) FILTER (hours > 1 AND hours <= 24) AS within_day,
       count(*) FILTER (hours > 24 AND hours <= 8 * 24) AS within_window,
       count(*) FILTER (hours > 8 * 24) AS too_late,
       count(*) FILTER (hours IS NULL) AS undated,
       max(hours) AS max_delay_hours
FROM (SELECT received_at, (epoch_us(received_at) - epoch_us(event_time)) / 3.6e9 AS hours FROM yard_gate_events)
GROUP BY ALL
