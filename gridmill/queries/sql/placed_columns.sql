-- Every column of every aligned fragment, with its position and label in the whole chain.
WITH own AS (
    SELECT *, list_position(source_cols, position) - 1 AS paired, own_labels[position + 1] AS cell
    FROM (SELECT *, unnest(range(len(own_labels))) AS position FROM aligned_fragments)
), marked AS (
    SELECT *, if(regexp_full_match(lower(cell), 'col_[0-9]+'), NULL, {LOWER}) AS name,
           if(name IS NULL, list_max(list_transform(source_cols, lambda col, i: if(col < position, i, 0))), 0) AS gap
    FROM own
), repeated AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, page, table_no, paired, name, gap ORDER BY position) AS nth
    FROM marked
), numbered AS (
    SELECT *, coalesce(paired, len(labels) - 1 + dense_rank() OVER (
        PARTITION BY doc_id, head_page, head_table_no, paired ORDER BY debut))::INTEGER AS col_idx
    FROM (
        SELECT *, min({'page': page, 'position': position, 'label': cell}) OVER (
            PARTITION BY doc_id, head_page, head_table_no, paired, name, gap, nth) AS debut
        FROM repeated
    )
)
SELECT doc_id, page, table_no, head_page, head_table_no, col_idx,
       coalesce(labels[paired + 1], if(name IS NULL, 'col_' || (col_idx + 1), debut.label)) AS label,
       paired IS NULL AS gained, list_transform(records, lambda line: line[position + 1]) AS cells
FROM numbered
