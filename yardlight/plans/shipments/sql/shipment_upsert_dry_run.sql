-- What the last day's polls would do to the shipments of the earlier ones.
-- uses: shipment_payload_normalize
WITH last_records AS (
    SELECT shipment_id, polled_at >= TIMESTAMP '2026-03-12' AS pending, status, eta, count(*) OVER side AS records
    FROM shipment_payload_normalize
    WINDOW side AS (PARTITION BY shipment_id, polled_at >= TIMESTAMP '2026-03-12')
    QUALIFY row_number() OVER (side ORDER BY polled_at DESC, file_id DESC, position DESC) = 1
)
SELECT n.shipment_id,
       CASE WHEN o.shipment_id IS NULL THEN 'insert'
            WHEN o.status IS NOT DISTINCT FROM n.status AND o.eta IS NOT DISTINCT FROM n.eta THEN 'unchanged'
            ELSE 'update' END AS action,
       n.records AS batch_records, o.status AS old_status, n.status AS new_status, o.eta AS old_eta, n.eta AS new_eta
FROM last_records n LEFT JOIN last_records o ON o.shipment_id = n.shipment_id AND NOT o.pending
WHERE n.pending
