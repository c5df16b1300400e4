SELECT doc_id, page, axis, pos, least(a, b) AS lo, greatest(a, b) AS hi, count(*) AS n_segments
FROM (
    SELECT doc_id, page, 'h' AS axis, y0 AS pos, x0 AS a, x1 AS b FROM page_segments WHERE y0 = y1
    UNION ALL
    SELECT doc_id, page, 'v', x0, y0, y1 FROM page_segments WHERE x0 = x1
)
WHERE a <> b AND isfinite(pos) AND isfinite(a) AND isfinite(b)
GROUP BY ALL
