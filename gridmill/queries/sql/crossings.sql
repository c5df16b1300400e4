-- Every horizontal and vertical rule of a page that come within 3 points of crossing.
SELECT doc_id, page, h.edge_no AS h_no, v.edge_no AS v_no, v.pos AS x, h.pos AS y
FROM join_edges AS h JOIN join_edges AS v USING (doc_id, page)
WHERE h.axis = 'h' AND v.axis = 'v' AND v.pos BETWEEN h.lo - 3 AND h.hi + 3 AND h.pos BETWEEN v.lo - 3 AND v.hi + 3
