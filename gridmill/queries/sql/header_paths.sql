WITH sides AS (
    SELECT doc_id, page, table_no, x0 AS x,
           row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY x0) AS col_no
    FROM table_cells GROUP BY doc_id, page, table_no, x0
), covering AS (
    SELECT *, dense_rank() OVER (PARTITION BY doc_id, page, table_no ORDER BY y0) AS row_no
    FROM table_cells JOIN sides USING (doc_id, page, table_no) WHERE x0 <= x AND x < x1
), heights AS (
    SELECT doc_id, page, table_no, coalesce(min(row_no) FILTER (is_plain), 1)::INTEGER AS n_header_rows
    FROM (SELECT doc_id, page, table_no, row_no, bool_and(x = x0) AS is_plain FROM covering GROUP BY ALL) GROUP BY ALL
)
SELECT doc_id, page, table_no, col_no::INTEGER - 1 AS col_idx, n_header_rows,
       coalesce(list(text ORDER BY y0, x0) FILTER (row_no <= n_header_rows AND text <> ''), []) AS label_path,
       if(len(label_path) > 0, array_to_string(label_path, ' / '), 'col_' || col_no) AS label
FROM covering JOIN heights USING (doc_id, page, table_no)
LEFT JOIN (SELECT doc_id, page, cell_no, {CLEAN} AS text FROM cell_texts) USING (doc_id, page, cell_no)
GROUP BY doc_id, page, table_no, col_no, n_header_rows
