WITH cells AS (
    SELECT *, regexp_replace(cell, '{SPACE}+', ' ', 'g') AS text, {LOWER} AS lowered,
           count(*) OVER (PARTITION BY doc_id, page, table_no, row_idx) AS n_values
    FROM filled_cells
), titles AS (
    SELECT *, regexp_replace(title, '{SPACE}+', ' ', 'g') AS term
    FROM title_dictionary WHERE length(title) >= 7 AND regexp_matches(title, '\pL')
), open_cells AS (
    SELECT *, split(text, ' ') AS words FROM cells JOIN titles USING (doc_id, page, table_no) WHERE n_values > 1
    QUALIFY NOT bool_or(suffix(cell, title) AND regexp_matches(left(cell, -length(title)), '{SPACE}$'))
        OVER (PARTITION BY doc_id, page, table_no, row_idx, col_idx)
), attempts AS (
    SELECT doc_id, page, table_no, row_idx, col_idx, cell, array_to_string(words[n_kept + 1 :], ' ') AS ending, term,
           title_rank, array_to_string(words[: n_kept], ' ') || ' ' || title AS respelled
    FROM (SELECT *, unnest(range(1, len(words))) AS n_kept FROM open_cells)
    WHERE list_filter(words[n_kept + 1 :], lambda word: regexp_full_match(word, '\p{Nd}+|[IVX]+'))
        = list_filter(split(term, ' '), lambda word: regexp_full_match(word, '\p{Nd}+|[IVX]+'))
    UNION ALL
    SELECT doc_id, page, table_no, row_idx, col_idx, cell, regexp_replace(lowered, '{SPACE}+', ' ', 'g'), marker,
           NULL, if(lowered = marker, cell, marker)
    FROM cells, unnest(['game theme', 'coin-in', 'coin-out']) AS markers(marker)
), near AS (
    -- DuckDB counts edits of bytes, so the texts are first respelt with one byte per character.
    SELECT *, levenshtein(translate(ending, letters, one_byte), translate(term, letters, one_byte)) AS edits
    FROM (SELECT *, array_to_string(list_distinct(split(ending || term, '')), '') AS letters
          FROM attempts WHERE abs(length(ending) - length(term)) <= 2),
         (SELECT string_agg(chr(code::INTEGER), '') AS one_byte FROM range(1, 128) AS codes(code))
    WHERE edits <= least(2, length(term) // 4)
    QUALIFY (title_rank IS NULL)
        = (count(DISTINCT term) FILTER (title_rank IS NULL) OVER (PARTITION BY doc_id, page, table_no, row_idx) = 3)
)
SELECT doc_id, page, table_no, row_idx, col_idx, cell, respelled
FROM near
QUALIFY row_number() OVER (
    PARTITION BY doc_id, page, table_no, row_idx, col_idx ORDER BY edits, title_rank, length(ending), term) = 1
    AND respelled <> cell
