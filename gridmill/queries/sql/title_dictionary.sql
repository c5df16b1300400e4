SELECT doc_id, page, table_no, cell AS title, count(*)::INTEGER AS n_rows,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY length(cell) DESC, cell)::INTEGER AS title_rank
FROM (SELECT * FROM filled_cells QUALIFY count(*) OVER (PARTITION BY doc_id, page, table_no, row_idx) = 1)
WHERE length(cell) > 2 OR col_idx = 1
GROUP BY doc_id, page, table_no, cell
