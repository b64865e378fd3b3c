-- The ten highest push delays in every delay file.
-- uses: dashboard_rows
WITH delays AS (
    SELECT file_id, row_no, texts[ifnull(list_position(header, 'facility'), 1)] AS facility,
           numbers[ifnull(list_position(header, 'push_delay'), 2)] AS push_delay
    FROM dashboard_rows
    WHERE sender = 'delay'
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY ifnull(push_delay, 0) DESC, row_no))::INTEGER AS position,
       facility, push_delay
FROM delays
QUALIFY position <= 10
