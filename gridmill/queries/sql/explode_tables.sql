SELECT doc_id, page, table_no, row_idx,
       row_number() OVER (PARTITION BY doc_id ORDER BY page, table_no, row_idx) AS seq, cells
FROM (SELECT *, unnest(range(len(cell_rows)))::INTEGER AS row_idx, unnest(cell_rows) AS cells FROM fragments)
