SELECT doc_id, page, table_no, row_idx, list_resize(cells, width) AS cells
FROM clean_cells JOIN grid_sizes USING (doc_id, page, table_no)
