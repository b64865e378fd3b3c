-- The non-empty lines of the landed delimited files, split into fields.
-- uses: feed_formats
WITH files AS (
    SELECT file_id, channel, ifnull(delimiter, ',') AS mark,
           string_split_regex(if(channel = 'feed', regexp_replace(body, '^\x{FEFF}', ''), body), '\r?\n') AS lines
    FROM landed_files LEFT JOIN feed_formats ON carrier_code = sender AND channel = 'feed'
    WHERE channel IN ('feed', 'metric')
)
SELECT file_id, channel, line_no::INTEGER AS line_no,
       list_transform(
           regexp_extract_all(mark || line, format('[{0}]((?:"(?:[^"]|"")*"?)?[^{0}]*)', mark), 1),
           lambda field: if(field LIKE '"%',
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
               field)) AS fields
FROM (SELECT file_id, channel, mark, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files)
WHERE line <> ''
