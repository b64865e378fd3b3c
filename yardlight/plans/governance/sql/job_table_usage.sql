-- The tables that each statement reads and writes.
-- uses: table_mentions
SELECT DISTINCT script_id, statement_no, table_name, access, job_name FROM table_mentions
