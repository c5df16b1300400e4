WITH cuts AS (
    SELECT doc_id, page, table_no, row_idx, rtrim(max(before)) AS stays, arg_max(title, before) AS moves
    FROM title_endings JOIN blank_run_length USING (doc_id, page, table_no, row_idx)
    WHERE col_idx = 1 AND ends_with(before, ' ') AND blank_run >= 2 AND NOT first_blank
    GROUP BY doc_id, page, table_no, row_idx
), pieces AS (
    SELECT *, row_idx AS source_idx, unnest(if(moves IS NULL, [false], [false, true])) AS is_new
    FROM (SELECT doc_id, page, table_no, row_idx, cells FROM clean_cells)
    LEFT JOIN cuts USING (doc_id, page, table_no, row_idx)
)
SELECT doc_id, page, table_no,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY source_idx, is_new)::INTEGER - 1 AS row_idx,
       source_idx,
       list_transform(cells, lambda cell, i: if(is_new, if(i = 2, moves, NULL), if(i = 2, ifnull(stays, cell), cell)))
           AS cells
FROM pieces
