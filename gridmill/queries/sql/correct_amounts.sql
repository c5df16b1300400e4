SELECT own.doc_id, own.logical_table, own.logical_row, own.col_idx, labels[own.col_idx + 1] AS label, own.cell,
       if(own.logical_row = found.logical_row AND own.col_idx = found.col_idx, corrected, amount)::DECIMAL(38, 4)
           AS amount,
       CASE WHEN own.logical_row = found.logical_row AND own.col_idx = found.col_idx THEN 'corrected'
            WHEN status <> 'located' THEN 'doubtful' ELSE 'as_printed' END AS standing
FROM summed_cells AS own
LEFT JOIN locate_misread_amounts AS found
  ON own.doc_id = found.doc_id AND own.logical_table = found.logical_table
 AND coalesce(total_row, own.logical_row) = last_row
WHERE own.amount IS NOT NULL OR standing = 'corrected'
