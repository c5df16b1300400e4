SELECT doc_id, page, table_no, body.row_idx + 1 - has_header::INTEGER AS row_number,
       list_transform(top.cells, lambda cell, i: if(has_header AND cell <> '', cell, 'col_' || i)) AS labels,
       body.cells
FROM pad_rows AS body
JOIN pad_rows AS top USING (doc_id, page, table_no)
JOIN detect_header USING (doc_id, page, table_no)
WHERE top.row_idx = 0 AND body.row_idx >= has_header::INTEGER
