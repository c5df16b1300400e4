SELECT doc_id, page, table_no, row_number, col_idx, label,
       (if(body = cell, '', '-') || regexp_replace(body, '[^0-9.]', '', 'g'))::DECIMAL(22, 4) AS amount
FROM (
    SELECT *, regexp_replace(cell, '^(?:\((.*)\)|[-−](.*))$', '\1\2') AS body
    FROM (
        SELECT *, unnest(range(len(cells)))::INTEGER AS col_idx, unnest(labels) AS label, unnest(cells) AS cell
        FROM repair_tables
    )
)
WHERE regexp_full_match(body, '([$£€] ?)?([0-9]{1,18}|[0-9]{1,3}(,[0-9]{3}){1,5})(\.[0-9]{1,4})?')
