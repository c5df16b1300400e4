SELECT doc_id, count(page) AS n_tables, count(DISTINCT page) AS n_pages, coalesce(max(n_cols), 0) AS max_width,
       doc_id IN (SELECT doc_id FROM raw_tables WHERE decode_error IS NOT NULL) AS failed,
       doc_id IN (SELECT doc_id FROM report_docs) AS registered
FROM (SELECT doc_id FROM report_docs UNION SELECT doc_id FROM raw_tables)
LEFT JOIN table_widths USING (doc_id)
GROUP BY doc_id
