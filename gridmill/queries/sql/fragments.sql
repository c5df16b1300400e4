-- Every decoded table once, with null grids and null rows made empty.
SELECT DISTINCT ON (doc_id, page, table_no)
       doc_id, page, table_no, bbox, page_height, decoder_labels,
       list_transform(coalesce(cell_rows, []), lambda cells: coalesce(cells, [])) AS cell_rows
FROM raw_tables
WHERE page IS NOT NULL AND table_no IS NOT NULL AND decode_error IS NULL
