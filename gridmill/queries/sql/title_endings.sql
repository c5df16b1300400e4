-- Every way to read a cell as some text, possibly none, followed by a numbered title.
SELECT doc_id, page, table_no, row_idx, col_idx, left(text, cut) AS before, substr(text, cut + 1) AS title
FROM (
    SELECT *, unnest(range(length(text))) AS cut
    FROM (SELECT *, regexp_replace(cell, '{SPACE}+', ' ', 'g') AS text FROM filled_cells)
    WHERE regexp_matches(text, '[A-Za-z] (\p{Nd}+|[IVX]+)$')
)
WHERE regexp_full_match(title, '[A-Za-z][A-Za-z ]+ [^ ]+')
