-- The text of every table cell that holds the centre of a word.
WITH inside AS (
    SELECT doc_id, page, w.x0, w.y0, w.x1, w.y1, word, max(cell_no) AS cell_no
    FROM distinct_words AS w JOIN table_cells AS c USING (doc_id, page)
    WHERE c.x0 <= (w.x0 + w.x1) / 2 AND (w.x0 + w.x1) / 2 < c.x1
      AND c.y0 <= (w.y0 + w.y1) / 2 AND (w.y0 + w.y1) / 2 < c.y1
    GROUP BY ALL
), lined AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY doc_id, page, cell_no ORDER BY y0) AS line_no
    FROM (SELECT *, y0 - lag(y0) OVER (PARTITION BY doc_id, page, cell_no ORDER BY y0) AS gap FROM inside)
)
SELECT doc_id, page, cell_no, string_agg(line, chr(10) ORDER BY line_no) AS cell
FROM (SELECT doc_id, page, cell_no, line_no, string_agg(word, ' ' ORDER BY x0, word) AS line FROM lined GROUP BY ALL)
GROUP BY ALL
