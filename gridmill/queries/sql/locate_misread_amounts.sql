WITH terms AS (
    -- Every check as a sum of signed cells that should be 0.
    SELECT doc_id, logical_table, total_row AS last_row, 'column ' || col_idx AS sum_id,
           logical_row, col_idx, cell, amount, if(is_total, -1, 1) AS sign
    FROM summed_cells
    QUALIFY count(amount) FILTER (is_total) OVER (PARTITION BY doc_id, logical_table, total_row, col_idx) = 1
    UNION ALL
    SELECT doc_id, logical_table, coalesce(total_row, logical_row), 'row ' || logical_row,
           logical_row, col_idx, cell, amount, if(place = 1, 1, -1)
    FROM win_cells
    QUALIFY count(amount) OVER (PARTITION BY doc_id, logical_table, logical_row) >= 2
), checked AS (
    SELECT *,
           count(DISTINCT sum_id) FILTER (excess <> 0) OVER (PARTITION BY doc_id, logical_table, last_row) AS n_broken,
           (coalesce(amount, 0) - sign * excess)::DECIMAL(38, 4) AS needed
    FROM (SELECT *, sum(sign * amount) OVER (PARTITION BY doc_id, logical_table, last_row, sum_id) AS excess FROM terms)
), tried AS (
    SELECT doc_id, logical_table, last_row, n_broken,
           {'logical_row': logical_row, 'col_idx': col_idx, 'cell': cell, 'corrected': min(needed)} AS change,
           count(*) FILTER (excess <> 0) = n_broken AND min(needed) = max(needed) AS mends
    FROM checked WHERE n_broken > 0 GROUP BY doc_id, logical_table, last_row, n_broken, logical_row, col_idx, cell
)
SELECT * EXCLUDE (it), it.*
FROM (
    SELECT doc_id, logical_table, last_row, n_broken, count(*) FILTER (mends) AS n_candidates,
           ['unexplained', 'located', 'ambiguous'][least(n_candidates, 2) + 1] AS status,
           if(n_candidates = 1, any_value(change) FILTER (mends), NULL) AS it
    FROM tried GROUP BY doc_id, logical_table, last_row, n_broken
)
