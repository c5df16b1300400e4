SELECT doc_id, page, table_no, coalesce(width, 0) AS n_cols, coalesce(texts, 0)::INTEGER AS n_text,
       coalesce(texts > 0 AND (height = 1 OR (texts >= width // 2 AND numbers > 0)), false) AS has_header
FROM fragments
LEFT JOIN grid_sizes USING (doc_id, page, table_no)
LEFT JOIN (
    SELECT doc_id, page, table_no,
           count(*) FILTER (row_idx = 0 AND number_cells.cell IS NULL) AS texts,
           count(number_cells.cell) FILTER (row_idx BETWEEN 1 AND 3) AS numbers
    FROM filled_cells LEFT JOIN number_cells USING (doc_id, page, table_no, row_idx, col_idx)
    GROUP BY doc_id, page, table_no
) USING (doc_id, page, table_no)
