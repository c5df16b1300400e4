SELECT doc_id, page, table_no, row_idx, col_idx,
       regexp_replace(left(cell, -length(title)), '{SPACE}+$', '') AS prefix, title
FROM filled_cells JOIN title_dictionary USING (doc_id, page, table_no)
WHERE ends_with(cell, title) AND regexp_matches(left(cell, -length(title)), '{SPACE}$')
QUALIFY row_number() OVER (PARTITION BY doc_id, page, table_no, row_idx, col_idx ORDER BY title_rank) = 1
