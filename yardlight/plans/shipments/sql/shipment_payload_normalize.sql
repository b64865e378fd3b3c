-- The shipment records of the accepted polls.
-- uses: shipment_poll_report
FROM poll_elements WHERE file_id IN (SELECT file_id FROM shipment_poll_report WHERE error_kind IS NULL)
