SELECT doc_id, logical_table, total_row AS logical_row, col_idx, max(amount) FILTER (is_total) AS printed,
       coalesce(sum(amount) FILTER (NOT is_total), 0) AS computed, count(amount) FILTER (NOT is_total) AS n_amounts,
       printed = computed AS agrees
FROM summed_cells GROUP BY doc_id, logical_table, total_row, col_idx HAVING printed IS NOT NULL
