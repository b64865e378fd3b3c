-- The shipments table once all polls have arrived.
-- uses: shipment_poll_upsert
FROM shipment_poll_upsert
