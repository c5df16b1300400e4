-- One row per cleaned cell that is not blank.
SELECT doc_id, page, table_no, row_idx, col_idx, cell
FROM (SELECT *, unnest(range(len(cells)))::INTEGER AS col_idx, unnest(cells) AS cell FROM clean_cells)
WHERE cell <> ''
