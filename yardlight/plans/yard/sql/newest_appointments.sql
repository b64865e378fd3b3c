-- The rows that share their appointment's greatest version.
-- uses: typed_appointments
FROM typed_appointments
QUALIFY version IS NOT DISTINCT FROM max(version) OVER (PARTITION BY appointment_id)
