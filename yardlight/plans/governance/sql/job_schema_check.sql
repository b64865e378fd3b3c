-- The tables and columns in the jobs' SQL that the registry lacks.
-- uses: table_mentions
WITH known AS (
    SELECT table_name, lower(name) AS column_name
    FROM (SELECT lower(table_name) AS table_name, unnest(column_names) AS name FROM table_registry)
    WHERE name IS NOT NULL
), aliases AS (
    SELECT script_id, statement_no, alias, any_value(table_name) AS table_name
    FROM table_mentions
    WHERE access = 'read'
    GROUP BY ALL
    HAVING count(DISTINCT table_name) = 1
), qualified AS (
    SELECT script_id, statement_no, job_name, split_part(token, '.', 1) AS alias,
           split_part(token, '.', 2) AS column_name
    FROM script_tokens
    WHERE is_name AND token SIMILAR TO '[^.]+\.[^.]+'
)
SELECT script_id, statement_no, table_name, column_name, 'unknown_column' AS finding, job_name
FROM qualified
JOIN aliases USING (script_id, statement_no, alias)
ANTI JOIN known USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM known)
UNION
SELECT script_id, statement_no, table_name, NULL, 'unknown_table', job_name
FROM table_mentions ANTI JOIN (SELECT lower(table_name) AS table_name FROM table_registry) USING (table_name)
