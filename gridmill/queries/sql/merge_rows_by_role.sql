WITH anchored AS (
    SELECT *, max(if(role IN ('wrap', 'blank'), 0, row_idx)) OVER grid AS anchor,
           list_max(list_transform(cells, lambda cell, i: if(cell <> '', i, 0))) AS reach
    FROM clean_cells JOIN likeliest_roles USING (doc_id, page, table_no, row_idx)
    WINDOW grid AS (PARTITION BY doc_id, page, table_no ORDER BY row_idx)
), gathered AS (
    SELECT doc_id, page, table_no, anchor, first(role ORDER BY row_idx) AS role, max(reach) AS reach,
           list(cells ORDER BY row_idx) AS lines
    FROM anchored GROUP BY ALL
)
SELECT doc_id, page, table_no,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY anchor)::INTEGER - 1 AS row_idx,
       anchor AS source_idx, len(lines)::INTEGER - 1 AS n_absorbed, role,
       list_transform(range(1, greatest(len(lines[1]), reach) + 1), lambda i: coalesce(
           list_aggregate(list_transform(lines, lambda line: nullif(line[i], '')), 'string_agg', ' '), lines[1][i]))
           AS cells
FROM gathered WHERE (SELECT count(known) FROM row_traits) > 0
UNION ALL
SELECT * EXCLUDE (cells), 'data', cells FROM merge_wrapped_rows WHERE (SELECT count(known) FROM row_traits) = 0
