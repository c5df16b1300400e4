WITH titles AS (
    SELECT DISTINCT doc_id, page, table_no, regexp_replace({LOWER}, '{SPACE}+', ' ', 'g') AS term
    FROM (SELECT *, title AS cell FROM title_dictionary)
), terms AS (
    SELECT term, bool_or(is_marker) AS is_marker, count(*) FILTER (NOT is_marker) AS n_fragments
    FROM (SELECT term, false AS is_marker FROM titles WHERE length(term) >= 7 AND regexp_matches(term, '\pL')
          UNION ALL SELECT unnest(['game theme', 'coin-in', 'coin-out']), true)
    GROUP BY term
), endings AS (
    SELECT array_to_string(words[i + 1 :], ' ') AS ending, count(*) AS n_cells
    FROM (SELECT string_split_regex({LOWER}, '{SPACE}+') AS words, unnest(range(len(words))) AS i FROM filled_cells)
    GROUP BY ALL
), pairs AS (
    -- DuckDB counts edits of bytes, so texts beyond ASCII are first respelt with one byte per character.
    SELECT *, CASE WHEN strlen(ending || term) = length(ending || term) THEN levenshtein(ending, term) ELSE levenshtein(
        translate(ending, array_to_string(list_distinct(split(ending || term, '')), ''), one_byte),
        translate(term, array_to_string(list_distinct(split(ending || term, '')), ''), one_byte))
        END::INTEGER AS distance
    FROM endings JOIN terms ON length(ending) BETWEEN length(term) - 2 AND length(term) + 2,
         (SELECT string_agg(chr(code::INTEGER), '') AS one_byte FROM range(1, 128) AS codes(code))
)
SELECT ending, n_cells, bool_or(distance = 0) AS is_term, count(*) FILTER (distance > 0) AS n_terms,
       first(term ORDER BY distance, NOT is_marker, -n_fragments, term) FILTER (distance > 0) AS term,
       min(distance) FILTER (distance > 0) AS distance
FROM pairs WHERE distance <= 2 GROUP BY ending, n_cells HAVING n_terms > 0
