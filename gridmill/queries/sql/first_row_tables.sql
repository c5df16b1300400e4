SELECT doc_id, page, table_no - 1 AS table_index, body.row_idx AS row_number,
       list_resize(top.cells, n_cols) AS labels, list_resize(body.cells, n_cols) AS cells
FROM explode_tables AS body
JOIN explode_tables AS top USING (doc_id, page, table_no)
JOIN table_widths USING (doc_id, page, table_no)
WHERE top.row_idx = 0 AND body.row_idx > 0
