SELECT doc_id, page, table_no, row_number,
       nullif(cells[list_position(names, 'game theme')], '') AS game_theme,
       nullif(cells[list_position(names, 'coin-in')], '') AS coin_in,
       nullif(cells[list_position(names, 'coin-out')], '') AS coin_out
FROM (SELECT *, list_transform(labels, lambda label: lower(label)) AS names FROM repair_tables)
WHERE list_has_all(names, ['game theme', 'coin-in', 'coin-out'])
