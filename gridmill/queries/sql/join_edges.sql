SELECT doc_id, page, axis,
       row_number() OVER (PARTITION BY doc_id, page, axis ORDER BY pos, stretch)::INTEGER AS edge_no,
       pos, min(lo) AS lo, max(hi) AS hi, count(*)::INTEGER AS n_pieces
FROM (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY doc_id, page, axis, pos ORDER BY lo) AS stretch
    FROM (
        SELECT *, lo - max(hi) OVER earlier AS gap
        FROM snap_edges
        WINDOW earlier AS (
            PARTITION BY doc_id, page, axis, pos ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)
GROUP BY doc_id, page, axis, pos, stretch
HAVING max(hi) - min(lo) >= 3
