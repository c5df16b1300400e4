SELECT doc_id, page, table_no, len(cell_rows)::INTEGER AS n_rows, n_cols,
       max(n_cols) OVER (PARTITION BY doc_id) AS document_cols
FROM (
    SELECT *, coalesce(list_max(list_transform(cell_rows, lambda cells: len(cells))), 0)::INTEGER AS n_cols
    FROM fragments
)
