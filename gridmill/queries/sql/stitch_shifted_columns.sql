SELECT doc_id, page, table_no, row_number, head_page, head_table_no, labels, source_cols,
       list_transform(source_cols, lambda col: line[col + 1]) AS cells,
       list_filter(line, lambda cell, i: NOT list_contains(source_cols, i - 1)) AS extra_cells
FROM (SELECT *, unnest(records) AS line, unnest(range(len(records)))::INTEGER + 1 AS row_number FROM aligned_fragments)
