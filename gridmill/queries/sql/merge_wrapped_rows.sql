WITH RECURSIVE described AS (
    SELECT doc_id, page, table_no, row_idx, any_value(len(cells)) AS length, coalesce(max(col_idx) + 1, 0) AS reach,
           count(cell) >= 3 OR (count(cell) = 1 AND count(normalized) = 1) AS stands_alone
    FROM clean_cells
    LEFT JOIN filled_cells USING (doc_id, page, table_no, row_idx)
    LEFT JOIN title_cells USING (doc_id, page, table_no, row_idx, col_idx)
    GROUP BY doc_id, page, table_no, row_idx
), anchored AS (
    SELECT doc_id, page, table_no, row_idx, row_idx AS anchor, length AS width FROM described WHERE row_idx = 0
    UNION ALL
    SELECT below.doc_id, below.page, below.table_no, below.row_idx,
           if(stands_alone OR reach > width, below.row_idx, anchor), if(stands_alone OR reach > width, length, width)
    FROM anchored AS above
    JOIN described AS below
      ON below.doc_id = above.doc_id AND below.page = above.page AND below.table_no = above.table_no
     AND below.row_idx = above.row_idx + 1
), gathered AS (
    SELECT doc_id, page, table_no, anchor, list(cells ORDER BY row_idx) AS lines
    FROM anchored JOIN clean_cells USING (doc_id, page, table_no, row_idx)
    GROUP BY doc_id, page, table_no, anchor
)
SELECT doc_id, page, table_no,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY anchor)::INTEGER - 1 AS row_idx,
       anchor AS source_idx, len(lines)::INTEGER - 1 AS n_absorbed,
       list_transform(lines[1], lambda cell, i: coalesce(
           list_aggregate(list_transform(lines, lambda line: nullif(line[i], '')), 'string_agg', ' '), cell)) AS cells
FROM gathered
