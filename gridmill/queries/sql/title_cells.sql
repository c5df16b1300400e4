SELECT doc_id, page, table_no, row_idx, col_idx, normalized,
       regexp_matches(normalized, '(^|[^\pL\pN_])[A-Za-z][A-Za-z ]+ (\p{Nd}+|[IVX]+)([^\pL\pN_]|$)') AS numbered
FROM (SELECT *, regexp_replace(cell, '{SPACE}+', ' ', 'g') AS normalized FROM filled_cells)
WHERE length(normalized) >= 3 AND (numbered OR regexp_full_match(normalized, '\P{Nd}*[A-Za-z]\P{Nd}*'))
