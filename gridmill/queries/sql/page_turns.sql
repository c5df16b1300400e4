-- Each repaired table with the labels of the one that the page before left open, if it could go on with that.
SELECT *, if(near_top AND lag(near_bottom) OVER earlier AND lag(page::BIGINT) OVER earlier + 1 = page,
             lag(names) OVER earlier, NULL) AS open_names
FROM repaired_tables
WINDOW earlier AS (PARTITION BY doc_id ORDER BY page, table_no)
