-- Every stitched cell with its amount, and the row of the total that covers it, if any.
SELECT *, {AMOUNT} AS amount
FROM (
    SELECT doc_id, logical_table, logical_row, page, table_no, row_number, labels, is_total,
           min(if(is_total, logical_row, NULL)) OVER (PARTITION BY doc_id, logical_table ORDER BY logical_row DESC)
               AS total_row,
           unnest(cells) AS cell, unnest(range(len(cells)))::INTEGER AS col_idx
    FROM (SELECT *, coalesce(lower(cells[1]) IN ('total', 'subtotal'), false) AS is_total FROM stitch_pages)
)
