-- Every stretch of a horizontal rule between two vertical rules that cross it.
SELECT doc_id, page, a.y, a.v_no AS left_no, b.v_no AS right_no, a.x AS x0, b.x AS x1
FROM crossings AS a JOIN crossings AS b USING (doc_id, page, h_no)
WHERE a.x < b.x
