-- Null, empty, valid and invalid values per day and converted column.
-- uses: typed_appointments
WITH cells AS (
    SELECT created_at::DATE AS created_date,
           unnest(['unit_count', 'record_version', 'creation_datetime', 'arrival_datetime']) AS column_name,
           unnest([unit_count, record_version, creation_datetime, arrival_datetime]) AS text,
           unnest([units IS NOT NULL, version IS NOT NULL, created_at IS NOT NULL, arrived_at IS NOT NULL]) AS converts
    FROM typed_appointments
)
SELECT created_date, column_name, count(*) FILTER (text IS NULL) AS null_values,
       count(*) FILTER (text = '') AS empty_values, count(*) FILTER (converts) AS valid_values,
       count(*) FILTER (text <> '' AND NOT converts) AS invalid_values
FROM cells
GROUP BY ALL
