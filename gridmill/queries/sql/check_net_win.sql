SELECT doc_id, page, table_no, row_number, max(amount) FILTER (place = 3) AS printed,
       max(amount) FILTER (place = 1) - max(amount) FILTER (place = 2) AS computed, printed = computed AS agrees
FROM win_cells GROUP BY doc_id, page, table_no, row_number HAVING count(amount) = 3
