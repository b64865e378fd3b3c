-- Every job's edges as its SQL shows them and as the lineage records them.
-- uses: job_table_usage
WITH found AS (
    SELECT DISTINCT job_name, r.table_name AS upstream_table, w.table_name AS downstream_table, true AS is_found
    FROM job_table_usage r JOIN job_table_usage w USING (script_id, job_name)
    WHERE r.access = 'read' AND w.access = 'write'
), recorded AS (
    SELECT DISTINCT job_name, lower(upstream_table) AS upstream_table, lower(downstream_table) AS downstream_table,
           true AS is_recorded
    FROM lineage_edges
    WHERE job_name || upstream_table || downstream_table IS NOT NULL
)
SELECT job_name, upstream_table, downstream_table,
       CASE WHEN is_found AND is_recorded THEN 'confirmed' WHEN is_found THEN 'unrecorded'
            WHEN job_name IN (SELECT job_name FROM found) THEN 'obsolete' ELSE 'unverified' END AS status
FROM found FULL JOIN recorded USING (job_name, upstream_table, downstream_table)
