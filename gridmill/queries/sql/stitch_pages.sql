WITH numbered AS (
    SELECT *, (count(*) FILTER (NOT continues) OVER (PARTITION BY doc_id ORDER BY page, table_no))::INTEGER
               AS logical_table
    FROM repaired_tables JOIN link_continuations USING (doc_id, page, table_no)
), lines AS (
    SELECT doc_id, logical_table, page, table_no, continues, names,
           first(labels) OVER (PARTITION BY doc_id, logical_table ORDER BY page, table_no) AS labels,
           unnest(records) AS cells, unnest(range(len(records)))::INTEGER + 1 AS row_number
    FROM numbered
)
SELECT doc_id, logical_table,
       row_number() OVER (PARTITION BY doc_id, logical_table ORDER BY page, table_no, row_number) AS logical_row,
       page, table_no, row_number, labels, cells
FROM lines
WHERE NOT (continues AND row_number = 1 AND len(cells) > 0
           AND list_transform(cells, lambda cell: coalesce({LOWER}, '')) = names)
