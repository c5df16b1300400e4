WITH cuts AS (
    SELECT doc_id, page, table_no, row_idx, col_idx, cut
    FROM (SELECT *, regexp_extract(cell, '^([\p{Nd}.,()-]+){SPACE}+(.*)', ['stays', 'moves']) AS cut FROM filled_cells)
    WHERE regexp_full_match(translate(cut.stays, ',()', ''), '-?(\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)')
      AND regexp_matches(cut.moves, '\pL')
    QUALIFY row_number() OVER (PARTITION BY doc_id, page, table_no, row_idx ORDER BY col_idx) = 1
), pieces AS (
    SELECT *, row_idx AS source_idx, unnest(if(cut IS NULL, [false], [false, true])) AS is_new
    FROM (SELECT doc_id, page, table_no, row_idx, cells FROM clean_cells)
    LEFT JOIN cuts USING (doc_id, page, table_no, row_idx)
)
SELECT doc_id, page, table_no,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY source_idx, is_new)::INTEGER - 1 AS row_idx,
       source_idx,
       list_transform(cells, lambda cell, i:
           if(is_new, if(i = 1, cut.moves, NULL), if(i = col_idx + 1, cut.stays, cell))) AS cells
FROM pieces
