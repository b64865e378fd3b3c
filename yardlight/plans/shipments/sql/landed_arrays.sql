-- The landed files with the elements of their body, which are null unless it is a JSON array.
SELECT * EXCLUDE (body, document), if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS elements
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM landed_files)
