-- Every cleaned row with its level of each trait, and the number of the role that its latest valid review gives it.
WITH described AS (
    SELECT *, list_filter(cells, lambda cell: cell <> '') AS filled, least(len(filled), 3) AS n,
           max(len(cells)) OVER (PARTITION BY doc_id, page, table_no) AS width,
           list_transform(filled[:2], lambda cell: CASE
               WHEN lower(cell) IN ('total', 'subtotal') THEN 1
               WHEN regexp_full_match(cell, '\PL*\p{Nd}[.,]\p{Nd}\PL*') THEN 2
               WHEN regexp_full_match(cell, '\PL*\p{Nd}\PL*') THEN 3
               WHEN regexp_full_match(cell, '\PL+') THEN 4
               WHEN regexp_full_match(cell, '[^ \t-\r]*\p{Nd}[^ \t-\r]*') THEN 5
               WHEN regexp_matches(cell, '^\p{Ll}') THEN 6
               WHEN regexp_full_match(cell, '[^ \t-\r]+') THEN 7
               WHEN regexp_full_match(cell, '\P{Nd}+') THEN 8
               WHEN regexp_full_match(cell, '\P{Nd}+ \p{Nd}+') THEN 9
               ELSE 10 END) AS kinds
    FROM clean_cells
), reviewed AS (
    SELECT doc_id, page, table_no, row_idx,
           list_position(['data', 'header', 'title', 'wrap', 'total', 'blank'], row_role) AS known
    FROM row_reviews WHERE known IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc_id, page, table_no, row_idx ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT doc_id, page, table_no, row_idx, known, [
    (n * 11 + coalesce(kinds[1], 0)) * 11 + if(n = 2, kinds[2], 0),
    n * 2 + (2 * len(filled) <= len(cells))::INTEGER,
    if(n = 0, 0, least(list_position(cells, filled[1]), 3)),
    2 * len(list_filter(filled, lambda cell: regexp_matches(cell, '\pL'))) // greatest(len(filled), 1),
    (2 * len(cells) <= width)::INTEGER
] AS levels
FROM described LEFT JOIN reviewed USING (doc_id, page, table_no, row_idx)
