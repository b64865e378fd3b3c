-- The ten highest forecasts for the current week in every forecast file.
-- uses: dashboard_rows
WITH this_week AS (
    SELECT file_id, row_no, texts[ifnull(list_position(header, 'facility'), 1)] AS facility,
           numbers[ifnull(list_position(header, 'forecast_p50'), 2)] AS forecast_p50
    FROM (SELECT *, ifnull(list_position(header, 'weeks_from_now'), 3) AS weeks FROM dashboard_rows)
    WHERE sender = 'forecast' AND numbers[weeks] = 0 AND json_type(cells, '$[*]')[weeks] <> 'VARCHAR'
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY ifnull(forecast_p50, 0) DESC, row_no))::INTEGER AS position,
       facility, forecast_p50
FROM this_week
QUALIFY position <= 10
