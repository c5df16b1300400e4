-- The cells that are linked to another by shared corners, with the number of their table.
WITH RECURSIVE corners AS (
    SELECT doc_id, page, cell_no, unnest([[x0, y0], [x0, y1], [x1, y0], [x1, y1]]) AS corner FROM find_cells
), touching AS (
    SELECT DISTINCT doc_id, page, a.cell_no, b.cell_no AS neighbour
    FROM corners a JOIN corners b USING (doc_id, page, corner)
), reached AS (
    SELECT doc_id, page, cell_no, cell_no AS origin FROM touching GROUP BY ALL HAVING min(neighbour) = cell_no
    UNION
    SELECT doc_id, page, neighbour, origin FROM reached JOIN touching USING (doc_id, page, cell_no)
)
SELECT doc_id, page, dense_rank() OVER (PARTITION BY doc_id, page ORDER BY top, side, origin)::INTEGER AS table_no,
       cell_no, x0, y0, x1, y1
FROM (
    SELECT *, min(y0) OVER linked AS top, min(x0) OVER linked AS side
    FROM find_cells
    JOIN (SELECT doc_id, page, cell_no, min(origin) AS origin FROM reached GROUP BY ALL) USING (doc_id, page, cell_no)
    WINDOW linked AS (PARTITION BY doc_id, page, origin)
    QUALIFY count(*) OVER linked > 1
)
