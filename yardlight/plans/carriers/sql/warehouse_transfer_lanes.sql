-- Transfer loads per lane and week of pickup.
WITH latest_reports AS (
    SELECT DISTINCT ON (load_id) *
    FROM (SELECT load_id, load_date, pickup_date, delivery_date, nullif(origin_facility, '') AS origin_facility,
                 nullif(raw_destination, '') AS raw_destination
          FROM carrier_dwell_raw)
    WHERE load_id NOT IN ('', 'UNKNOWN')
    ORDER BY load_date DESC, origin_facility, raw_destination, pickup_date, delivery_date
), plans AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM (SELECT * REPLACE (nullif(final_destination, '') AS final_destination) FROM load_summary)
    WHERE account_type = 'TRANSFER'
    ORDER BY final_destination, unit_count
)
SELECT origin_facility, coalesce(final_destination, raw_destination) AS destination_facility,
       date_trunc('week', pickup_date)::DATE AS week_start, count(*) AS loads,
       ifnull(sum(unit_count), 0)::BIGINT AS units, count(delivery_date) AS delivered_loads,
       avg(delivery_date - pickup_date) FILTER (delivery_date >= pickup_date) AS avg_transit_days
FROM latest_reports JOIN plans ON shipment_id = load_id
GROUP BY ALL
