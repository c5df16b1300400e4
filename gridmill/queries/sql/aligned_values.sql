SELECT doc_id, page, table_no, row_number, head_page, head_table_no, col_idx, label, cell
FROM (SELECT *, unnest(cells) AS cell, unnest(range(len(cells)))::INTEGER + 1 AS row_number FROM placed_columns)
WHERE cell <> ''
