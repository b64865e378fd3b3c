-- The known mistakes in every statement, ranked by the tables that its job reaches.
-- uses: job_table_usage, lineage_blast_radius
WITH averages AS (
    SELECT a.script_id, a.statement_no, a.job_name, a.place, min(closing.place) AS closed_at
    FROM script_tokens a
    LEFT JOIN script_tokens closing ON closing.script_id = a.script_id AND closing.statement_no = a.statement_no
                                   AND closing.depth = a.depth AND closing.place > a.place
    WHERE a.ahead[:2] = ['avg', '('] AND a.ahead[3:6] <> ['greatest', '(', '0', ',']
    GROUP BY ALL
), snapshot_readers AS (
    FROM job_table_usage
    WHERE access = 'read' AND table_name IN (SELECT lower(table_name) FROM table_registry WHERE is_snapshot)
), findings AS (
    SELECT script_id, statement_no, 'snapshot_without_dedup' AS rule, job_name
    FROM script_tokens SEMI JOIN snapshot_readers USING (script_id, statement_no)
    GROUP BY ALL
    HAVING bool_or(token IN ('count', 'sum', 'avg') AND ahead[2] = '(')
       AND NOT bool_or(token IN ('distinct', 'row_number'))
    UNION
    SELECT script_id, statement_no, 'bare_numeric', job_name
    FROM script_tokens
    WHERE ahead[:3] = [':', ':', 'numeric'] AND ahead[4] IS DISTINCT FROM '('
    UNION
    SELECT script_id, statement_no, 'unfloored_dwell', a.job_name
    FROM averages a JOIN script_tokens t USING (script_id, statement_no)
    WHERE t.is_name AND contains(t.token, 'dwell') AND t.place > a.place AND ifnull(t.place < closed_at, true)
    UNION
    SELECT script_id, statement_no, 'wrong_run_key', job_name
    FROM script_tokens
    GROUP BY ALL
    HAVING bool_or(token = 'join')
       AND bool_or(is_name AND ahead[2] = '=' AND ahead[3] SIMILAR TO '[\w#.]+'
                   AND (suffix(token, 'active_vrid') OR suffix(ahead[3], 'active_vrid')))
    UNION
    SELECT script_id, statement_no, 'unguarded_entry', job_name
    FROM script_tokens
    GROUP BY ALL
    HAVING bool_or(is_name AND (contains(token, 'entry_time') OR contains(token, 'checkin_')))
       AND NOT bool_or(token = 'interval' AND lower(ifnull(ahead[2], '')) = $$'1 year'$$
                       OR ahead = ['dateadd', '(', 'year', ',', '-', '1', ','])
), reach AS (
    SELECT job_name, count(reached) AS tables
    FROM (SELECT job_name, downstream_table AS reached FROM lineage_edges
          UNION
          SELECT job_name, affected_table
          FROM lineage_edges JOIN lineage_blast_radius ON changed_table = downstream_table)
    GROUP BY job_name
)
SELECT findings.*, ifnull(tables, 0) AS tables_reached,
       (dense_rank() OVER (ORDER BY ifnull(tables, 0) DESC))::INTEGER AS reach_rank
FROM findings LEFT JOIN reach USING (job_name)
