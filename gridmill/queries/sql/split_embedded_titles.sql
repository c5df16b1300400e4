WITH hits AS (
    SELECT doc_id, page, table_no, row_idx, col_idx, prefix AS stays, title AS moves, 1 AS preference
    FROM match_title_suffix
    UNION ALL
    SELECT doc_id, page, table_no, row_idx, col_idx, rtrim(min(before)), arg_min(title, before), 2
    FROM title_endings
    GROUP BY doc_id, page, table_no, row_idx, col_idx
    HAVING min(before) <> ''
), trimmed AS (
    SELECT doc_id, page, table_no, row_idx AS source_idx, col_idx, moves,
           list_transform(cells, lambda cell, i: if(i = col_idx + 1, stays, cell)) AS kept
    FROM clean_cells LEFT JOIN hits USING (doc_id, page, table_no, row_idx)
    QUALIFY row_number() OVER (PARTITION BY doc_id, page, table_no, row_idx ORDER BY col_idx, preference) = 1
), pieces AS (
    SELECT *, unnest(if(
               moves IS NULL OR (above[col_idx + 1] = moves AND len(list_filter(above, lambda cell: cell <> '')) = 1),
               [false], [false, true])) AS is_new
    FROM (SELECT *, lag(kept) OVER (PARTITION BY doc_id, page, table_no ORDER BY source_idx) AS above FROM trimmed)
)
SELECT doc_id, page, table_no,
       row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY source_idx, is_new DESC)::INTEGER - 1 AS row_idx,
       source_idx,
       if(is_new, list_transform(kept, lambda cell, i: if(i = col_idx + 1, moves, NULL)), kept) AS cells
FROM pieces
