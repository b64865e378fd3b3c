-- Per facility, the loads planned for it.
WITH loads AS (
    SELECT final_destination AS facility_code, max(unit_count) AS units, count(next_vrid) > 0 AS multi_stop,
           min(account_type) AS account
    FROM load_summary
    WHERE shipment_id IS NOT NULL
    GROUP BY final_destination, shipment_id
)
SELECT facility_code, count(*) AS planned_loads, sum(units)::BIGINT AS planned_units,
       avg(units) AS planned_units_per_load, count(*) FILTER (multi_stop) AS planned_multi_stop_loads,
       count(*) FILTER (account = 'VENDOR') AS planned_vendor_loads,
       count(*) FILTER (account = 'TRANSFER') AS planned_transfer_loads,
       count(*) FILTER (account = 'IMPORT') AS planned_import_loads,
       count(*) FILTER (account = 'PARCEL') AS planned_parcel_loads,
       count(*) FILTER (account = 'RETURNS') AS planned_returns_loads
FROM loads
GROUP BY facility_code
