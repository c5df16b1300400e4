SELECT doc_id, page, table_no, head_page, head_table_no,
       list_filter(labels, lambda label, i: source_cols[i] IS NULL) AS lost,
       list_filter(own_labels, lambda label, i: NOT list_contains(source_cols, i - 1)) AS gained,
       len(flatten(list_transform(records, lambda line:
           list_filter(line, lambda cell, i: cell <> '' AND NOT list_contains(source_cols, i - 1))))) AS n_unplaced
FROM aligned_fragments WHERE len(lost) + len(gained) > 0
