-- One row per fragment, empty ones included, with its place on the page, its labels and its records.
SELECT doc_id, page, table_no, decoder_labels, has_header,
       coalesce(isfinite(bbox.y0 + page_height) AND page_height > 0
                AND bbox.y0 / page_height <= 0.12, false) AS near_top,
       coalesce(isfinite(bbox.y1 + page_height) AND page_height > 0
                AND (page_height - bbox.y1) / page_height <= 0.12, false) AS near_bottom,
       list_transform(coalesce(lines[1], []), lambda cell, i: if(has_header AND cell <> '', cell, 'col_' || i))
           AS labels,
       list_transform(labels, lambda cell: {LOWER}) AS names,
       coalesce(lines, [])[1 + has_header::INTEGER :] AS records
FROM fragments
JOIN detect_header USING (doc_id, page, table_no)
LEFT JOIN (SELECT doc_id, page, table_no, list(cells ORDER BY row_idx) AS lines FROM pad_rows GROUP BY ALL)
    USING (doc_id, page, table_no)
