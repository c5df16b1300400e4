SELECT doc_id, page, table_no, row_idx, col_idx, names[col_idx + 1] AS label, cell AS dropped,
       cells[list_position(names, label)] AS kept
FROM filled_cells
JOIN clean_cells USING (doc_id, page, table_no, row_idx)
JOIN (SELECT doc_id, page, table_no, list_transform(cells, lambda cell: {LOWER}) AS names FROM find_marker_header)
    USING (doc_id, page, table_no)
WHERE label <> '' AND list_unique(list_transform([dropped, coalesce(kept, '')], lambda cell: {LOWER})) = 2
