SELECT doc_id, head_page, head_table_no, col_idx, label, gained, min(page) AS first_page, max(page) AS last_page,
       count(*) AS n_pages, sum(len(list_filter(cells, lambda cell: cell <> '')))::BIGINT AS n_values
FROM placed_columns GROUP BY ALL
