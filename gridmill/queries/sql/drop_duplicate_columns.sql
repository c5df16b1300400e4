SELECT doc_id, page, table_no, row_idx,
       list_filter(cells, lambda cell, i: coalesce(labels[i], '') = '' OR list_position(labels, labels[i]) = i) AS cells
FROM clean_cells
LEFT JOIN (
    SELECT doc_id, page, table_no, list_transform(cells, lambda cell: lower(cell)) AS labels FROM find_marker_header
) USING (doc_id, page, table_no)
