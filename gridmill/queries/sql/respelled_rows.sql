-- The cleaned rows with their misread titles and marker labels mended.
SELECT doc_id, page, table_no, row_idx, list_transform(cells, lambda cell, i: coalesce(changes[i - 1], cell)) AS cells
FROM clean_cells
LEFT JOIN (SELECT doc_id, page, table_no, row_idx, map_from_entries(list((col_idx::BIGINT, respelled))) AS changes
           FROM respelled_cells GROUP BY ALL) USING (doc_id, page, table_no, row_idx)
