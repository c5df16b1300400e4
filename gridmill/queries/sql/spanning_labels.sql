WITH RECURSIVE described AS (
    SELECT *, list_filter(cells, lambda cell: cell <> '') AS filled,
           list_filter(filled, lambda cell: regexp_matches(cell, '^\PL*\p{Nd}')) AS figures
    FROM clean_cells
    LEFT JOIN (SELECT doc_id, page, table_no, row_idx, count(*) AS numbers FROM number_cells GROUP BY ALL)
        USING (doc_id, page, table_no, row_idx)
), label_rows AS (
    SELECT doc_id, page, table_no, row_idx, list(cells) OVER above AS upper, max(len(cells)) OVER grid AS width
    FROM described
    WINDOW grid AS (PARTITION BY doc_id, page, table_no),
           above AS (PARTITION BY doc_id, page, table_no ORDER BY row_idx
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           rest AS (PARTITION BY doc_id, page, table_no ORDER BY row_idx DESC),
           body AS (PARTITION BY doc_id, page, table_no ORDER BY row_idx ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
    QUALIFY row_idx BETWEEN 1 AND 3 AND figures = [] AND len(filled) > greatest(max(len(filled)) OVER above, 1)
        AND max(len(list_filter(figures, lambda cell: NOT regexp_full_match(cell, '(19|20)[0-9]{2}')))) OVER above = 0
        AND len(filled) > coalesce(numbers, 0)
        AND (count(*) OVER rest = 1
             OR sum(numbers) OVER body > 0 AND len(filled) - coalesce(numbers, 0) >= max(len(cells)) OVER rest // 2)
), lifted AS (
    SELECT doc_id, page, table_no, row_idx AS n_lifted, width,
           list_filter(upper, lambda line: line[1] <> '' AND list_filter(line[2:], lambda c: c <> '') = []) AS banners,
           list_filter(upper, lambda line: list_filter(line[2:], lambda c: c <> '') <> []) AS levels
    FROM label_rows QUALIFY row_number() OVER (PARTITION BY doc_id, page, table_no ORDER BY row_idx) = 1
), descent AS (
    SELECT doc_id, page, table_no, levels, unnest(range(1, width + 1)) AS col_no, 1::BIGINT AS start,
           []::VARCHAR[] AS path
    FROM lifted
    UNION ALL
    SELECT doc_id, page, table_no, levels[2:], col_no, coalesce(owner, start),
           path || if(owner IS NULL, [], [levels[1][owner]])
    FROM (SELECT *, list_max(list_filter(range(start, col_no + 1), lambda i: levels[1][i] <> '')) AS owner
          FROM descent WHERE len(levels) > 0)
)
SELECT doc_id, page, table_no, n_lifted,
       nullif(array_to_string(list_transform(banners, lambda line: line[1]), ' / '), '') AS banner,
       list(path ORDER BY col_no) AS groups
FROM lifted JOIN descent USING (doc_id, page, table_no) WHERE len(descent.levels) = 0 GROUP BY ALL
