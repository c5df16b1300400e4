WITH lines AS (
    SELECT *, list_transform(cells, lambda cell:
                      regexp_full_match(cell, '(19|20)[0-9]{2}|[Dd]([1-9]|[12][0-9]|3[01])')) AS periods,
           len(list_filter(periods, lambda found: found)) AS n_periods,
           n_periods >= 2 AND 2 * n_periods > len(list_filter(cells, lambda cell: cell <> '')) AS is_heading
    FROM (
        SELECT doc_id, page, table_no, unnest(range(-1, len(records) + 1))::INTEGER AS row_number,
               unnest([list_transform(decoder_labels, lambda cell: {CLEAN}), labels] || records) AS cells
        FROM repaired_tables
    )
), headed AS (
    SELECT body.doc_id, body.page, body.table_no, body.row_number, unnest(range(len(body.cells)))::INTEGER AS col_idx,
           list_resize(body.cells, list_position(top.periods, true) - 1) AS row_keys,
           unnest(top.cells) AS label, unnest(top.periods) AS is_period, unnest(body.cells) AS cell
    FROM (SELECT * FROM lines WHERE row_number > 0 AND NOT is_heading) AS body
    ASOF JOIN (SELECT * FROM lines WHERE is_heading) AS top USING (doc_id, page, table_no, row_number)
)
SELECT doc_id, page, table_no, row_number, col_idx, row_keys,
       if(regexp_full_match(label, '[0-9]+'), 'year', 'day') AS period_kind,
       TRY_CAST(ltrim(label, 'Dd') AS INTEGER) AS period, cell, {AMOUNT} AS amount
FROM headed WHERE is_period AND cell <> ''
