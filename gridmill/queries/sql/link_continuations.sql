SELECT doc_id, page, table_no, near_top, near_bottom, coalesce(names = open_names, false) AS continues FROM page_turns
