SELECT doc_id, page, table_no, min(row_idx) AS row_idx, arg_min(cells, row_idx) AS cells,
       count(*)::INTEGER AS n_marker_rows
FROM clean_cells
WHERE list_has_all(list_transform(cells, lambda cell: lower(cell)), ['game theme', 'coin-in', 'coin-out'])
GROUP BY doc_id, page, table_no
