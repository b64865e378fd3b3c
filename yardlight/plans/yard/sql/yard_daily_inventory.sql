-- Units per yard and day, each counted once.
WITH units AS (
    SELECT updated_timestamp::DATE AS snapshot_date, yard_building_codes, is_empty, count(*) OVER unit AS updates
    FROM yard_snapshot_raw
    WHERE equipment_id IS NOT NULL AND updated_timestamp IS NOT NULL
    WINDOW unit AS (PARTITION BY updated_timestamp::DATE, owner, equipment_id)
    QUALIFY row_number() OVER (unit ORDER BY updated_timestamp DESC, yard_building_codes, is_empty) = 1
)
SELECT snapshot_date, yard_building_codes, count(*) AS units,
       count(*) FILTER (lower(is_empty) = 'true') AS empty_units, sum(updates)::BIGINT AS source_rows
FROM units
GROUP BY ALL
