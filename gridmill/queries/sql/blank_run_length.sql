SELECT doc_id, page, table_no, row_idx, coalesce(cells[1], '') = '' AS first_blank,
       row_idx - 1 - coalesce(max(row_idx) FILTER (cells[1] <> '') OVER above, -1) AS blank_run
FROM clean_cells
WINDOW above AS (PARTITION BY doc_id, page, table_no ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
