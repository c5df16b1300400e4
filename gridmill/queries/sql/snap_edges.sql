SELECT doc_id, page, axis, raw_pos, lo, hi, cluster_no,
       avg(raw_pos) OVER (PARTITION BY doc_id, page, axis, cluster_no) AS pos
FROM (
    SELECT *,
           1 + count(*) FILTER (step > 3) OVER (PARTITION BY doc_id, page, axis ORDER BY raw_pos)::INTEGER AS cluster_no
    FROM (
        SELECT *, pos AS raw_pos, pos - lag(pos) OVER (PARTITION BY doc_id, page, axis ORDER BY pos) AS step
        FROM ruling_edges
    )
)
