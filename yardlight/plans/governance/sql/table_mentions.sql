-- Every place where a statement reads or writes a table, with the alias that follows.
-- uses: script_tokens
WITH mentions AS (
    SELECT script_id, statement_no, job_name, token AS table_name, if(ahead[2] = 'as', ahead[3], ahead[2]) AS alias,
           CASE WHEN behind[1] = 'update'
                  OR behind[2] || ' ' || behind[1] IN ('insert into', 'delete from', 'truncate table', 'create table')
                    THEN 'write'
                WHEN behind[1] = 'from' AND behind[2] = 'distinct' THEN NULL
                WHEN behind[1] = 'from' AND behind[2] SIMILAR TO '[\w#.]+' AND behind[3:4] = ['(', 'extract'] THEN NULL
                WHEN behind[1] IN ('from', 'join') THEN 'read'
           END AS access,
           bool_or(behind[1] IN ('with', ',') AND ahead[2:3] = ['as', '('])
               OVER (PARTITION BY script_id, statement_no, token) AS is_defined
    FROM script_tokens
    WHERE is_name AND token NOT LIKE '#%'
)
FROM mentions WHERE access = 'write' OR access = 'read' AND NOT is_defined
