-- All appointment rows with their text fields converted where that is safe.
SELECT *,
       if(trim(record_version, ' ') SIMILAR TO '-?[0-9]+(\.[0-9]*)?', try_cast(record_version AS DOUBLE), NULL) AS version,
       if(trim(unit_count, ' ') SIMILAR TO '-?[0-9]+', try_cast(unit_count AS INTEGER), NULL) AS units,
       if(creation_datetime SIMILAR TO form, try_cast(creation_datetime AS TIMESTAMP), NULL) AS created_at,
       if(arrival_datetime SIMILAR TO form, try_cast(arrival_datetime AS TIMESTAMP), NULL) AS arrived_at
FROM (SELECT *, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS form FROM inbound_appointments)
