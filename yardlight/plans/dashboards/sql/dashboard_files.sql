-- The dashboard files; `rows` is null unless the body is an array of arrays.
-- uses: landed_arrays
SELECT file_id, sender, landed_at,
       if(len(list_filter(elements, lambda element: json_type(element) = 'ARRAY')) = len(elements), elements, NULL) AS rows
FROM landed_arrays
WHERE channel = 'dashboard'
