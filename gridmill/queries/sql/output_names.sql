SELECT doc_id, translate(replace(doc_id, '.pdf', ''), ':/\', '___') || ending AS file_name, kind,
       count(*) OVER (PARTITION BY file_name) AS n_docs
FROM (
    SELECT doc_id, '_page_' || page || '_table_' || table_no || '.csv' AS ending, 'table' AS kind FROM fragments
    UNION
    SELECT doc_id, '_combined.csv', 'combined' FROM fragments
)
