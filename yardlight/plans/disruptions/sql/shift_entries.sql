-- Every row of every submitted shift report, typed.
-- uses: landed_arrays
WITH elements AS (
    SELECT file_id, sender, generate_subscripts(elements, 1) AS place, unnest(elements) AS cells
    FROM landed_arrays
    WHERE channel = 'shift'
)
SELECT file_id, place::INTEGER AS position, sender, texts[1] AS run_label, texts[2] AS section, texts[3] AS metric,
       if(left(texts[4], 10) SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(left(texts[4], 10) AS DATE), NULL) AS report_date,
       CASE WHEN ifnull(texts[5], '') = '' THEN 0
            WHEN texts[5] SIMILAR TO '-?\d+' THEN try_cast(texts[5] AS BIGINT)
            WHEN json_type(cells, '$[4]') = 'DOUBLE' THEN try_cast(trunc(texts[5]::DOUBLE) AS BIGINT)
       END AS value,
       json_type(cells) = 'ARRAY' AND len(texts) = 5 AS well_formed
FROM (SELECT *, json_extract_string(cells, '$[*]') AS texts FROM elements)
