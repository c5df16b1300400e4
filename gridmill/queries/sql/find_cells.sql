SELECT doc_id, page, row_number() OVER (PARTITION BY doc_id, page ORDER BY y0, x0)::INTEGER AS cell_no, x0, y0, x1, y1
FROM (
    SELECT doc_id, page, x0, top.y AS y0, x1, bottom.y AS y1
    FROM spans AS top JOIN spans AS bottom USING (doc_id, page, left_no, right_no, x0, x1)
    WHERE top.y < bottom.y
    QUALIFY row_number() OVER (PARTITION BY doc_id, page, x0, y0 ORDER BY (x1 - x0) * (y1 - y0), y1) = 1
)
