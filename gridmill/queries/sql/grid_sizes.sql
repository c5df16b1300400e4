-- The height and width of each cleaned grid that has rows.
SELECT doc_id, page, table_no, count(*) AS height, max(len(cells))::INTEGER AS width
FROM clean_cells
GROUP BY doc_id, page, table_no
