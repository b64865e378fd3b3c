-- Every token of every statement, with its place and the depth of parentheses behind it.
WITH scanned AS (
    SELECT script_id, job_name, regexp_extract_all(
        sql_text, $$(?s)--[^\n]*|/\*.*?(?:\*/|\z)|'(?:[^']|'')*'?|[\w#."]+|[^\t-\r\x{85}\p{Z}]$$) AS pieces
    FROM job_scripts
), tokens AS (
    SELECT script_id, job_name, place, regexp_matches(piece, '^[\w#."]') AS is_name,
           if(is_name, lower(replace(piece, '"', '')), piece) AS token,
           count(*) FILTER (piece = ';') OVER (PARTITION BY script_id ORDER BY place) AS semicolons
    FROM (SELECT script_id, job_name, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM scanned)
    WHERE piece[:2] NOT IN ('--', '/*')
)
SELECT script_id, (dense_rank() OVER (PARTITION BY script_id ORDER BY semicolons))::INTEGER AS statement_no, job_name,
       row_number() OVER statement AS place, token, is_name,
       sum(CASE token WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END) OVER statement AS depth,
       [lag(token, 1, '') OVER statement, lag(token, 2, '') OVER statement, lag(token, 3, '') OVER statement,
        lag(token, 4, '') OVER statement] AS behind,
       list(token) OVER (statement ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS ahead
FROM tokens
WHERE token NOT IN ('', ';')
WINDOW statement AS (PARTITION BY script_id, semicolons ORDER BY tokens.place)
