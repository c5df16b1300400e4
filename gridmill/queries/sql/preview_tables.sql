SELECT *, count(*) OVER (PARTITION BY doc_id, page, table_no) AS n_records
FROM repair_tables
QUALIFY row_number <= 5
