-- Status and shape of every dashboard file.
-- uses: dashboard_files
SELECT file_id, sender AS dashboard,
       CASE WHEN rows IS NULL THEN 'ignored' WHEN len(rows) < 2 THEN 'no_data' ELSE 'ok' END AS status,
       if(status = 'ok', len(rows) - 1, NULL) AS row_count,
       if(status = 'ok', json_array_length(rows[1])::BIGINT, NULL) AS column_count,
       status = 'ok' AND row_number() OVER (PARTITION BY sender, status ORDER BY landed_at DESC, file_id DESC) = 1
           AS is_current
FROM dashboard_files
