WITH RECURSIVE cut AS (
    SELECT doc_id, page, x0, y0, x1, y1, word, []::INTEGER[] AS path, false AS is_final
    FROM distinct_words WHERE x0 <= x1 AND y0 <= y1
    UNION ALL
    SELECT doc_id, page, x0, y0, x1, y1, word,
           path || CASE WHEN max(band) OVER region > 0 THEN [band]
                        WHEN max(strip) OVER region > 0 THEN [strip] ELSE [] END,
           max(band + strip) OVER region = 0
    FROM (
        SELECT *, (count(*) FILTER (gap_y > 20) OVER (PARTITION BY doc_id, page, path ORDER BY y0))::INTEGER AS band,
                  (count(*) FILTER (gap_x > 30) OVER (PARTITION BY doc_id, page, path ORDER BY x0))::INTEGER AS strip
        FROM (
            SELECT *, y0 - max(y1) OVER (region ORDER BY y0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_y,
                      x0 - max(x1) OVER (region ORDER BY x0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_x
            FROM cut WHERE NOT is_final WINDOW region AS (PARTITION BY doc_id, page, path)
        )
    )
    WINDOW region AS (PARTITION BY doc_id, page, path)
), placed AS (
    SELECT *, count(*) FILTER (gap_y > 3) OVER (PARTITION BY doc_id, page, path ORDER BY y0) AS row_idx,
              count(*) FILTER (gap_x > 3) OVER (PARTITION BY doc_id, page, path ORDER BY x0) AS col_idx
    FROM (
        SELECT *, y0 - lag(y0) OVER (region ORDER BY y0) AS gap_y,
                  x0 - max(x1) OVER (region ORDER BY x0 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_x
        FROM cut WHERE is_final WINDOW region AS (PARTITION BY doc_id, page, path)
    )
), regions AS (
    SELECT doc_id, page, path, min(x0) AS x0, min(y0) AS y0, max(x1) AS x1, max(y1) AS y1,
           max(row_idx) + 1 AS height, max(col_idx) + 1 AS width,
           list({'place': [row_idx, col_idx], 'word': word} ORDER BY x0, word) AS words
    FROM placed GROUP BY ALL
)
SELECT doc_id, page, row_number() OVER (PARTITION BY doc_id, page ORDER BY path)::INTEGER AS region_no, path,
       x0, y0, x1, y1, len(words)::INTEGER AS n_words, height > 1 AND width > 1 AS is_table,
       list_transform(range(height), lambda i: list_transform(range(width), lambda k: coalesce(array_to_string(
           list_transform(list_filter(words, lambda w: w.place = [i, k]), lambda w: w.word), ' '), ''))) AS cell_rows
FROM regions
