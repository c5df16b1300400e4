SELECT doc_id, page, table_no, row_idx, cleaned AS cells,
       len(list_filter(cleaned, lambda cell, i: cell IS DISTINCT FROM raw[i]))::INTEGER AS n_changed,
       len(list_filter(cleaned, lambda cell: coalesce(cell, '') = ''))::INTEGER AS n_blank
FROM (
    SELECT doc_id, page, table_no, row_idx, cells AS raw,
           list_transform(cells, lambda cell: {CLEAN}) AS cleaned
    FROM explode_tables
)
