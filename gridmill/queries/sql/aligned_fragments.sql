-- Every repaired fragment with its chain's head, and its own position for each of the head's columns.
WITH RECURSIVE chained AS (
    SELECT *, max(if(follows, NULL, [page, table_no])) OVER (PARTITION BY doc_id ORDER BY page, table_no) AS head
    FROM (
        SELECT *, coalesce(len(names) > 0 AND len(open_names) > 0 AND abs(len(names) - len(open_names)) <= 2 AND (
            NOT has_header OR 2 * len(list_filter(names, lambda name: name IN open_names)) > len(names)), false)
            AS follows
        FROM page_turns
    )
), headed AS (
    SELECT own.*, top.labels AS head_labels, top.names AS head_names, [own.page, own.table_no] AS place
    FROM chained AS own JOIN chained AS top ON own.doc_id = top.doc_id AND own.head = [top.page, top.table_no]
), shapes AS (
    SELECT doc_id, head, place, col_idx, count(*) AS n,
           if(regexp_matches(cell, '\pL'), 'letters', regexp_replace(cell, '[0-9]', '9', 'g')) AS shape
    FROM (SELECT *, unnest(cells) AS cell, unnest(range(len(cells))) AS col_idx
          FROM (SELECT doc_id, head, place, unnest(records) AS cells FROM headed))
    WHERE cell <> '' GROUP BY ALL
), overlap AS (
    SELECT doc_id, own.place, top.col_idx AS head_col, own.col_idx AS own_col, sum(least(own.n, top.n))::BIGINT AS n
    FROM shapes AS own JOIN shapes AS top USING (doc_id, head, shape) WHERE top.place = head GROUP BY ALL
), partial AS (
    -- The best pairing of the first head columns for each number of the follower's columns that it uses up.
    SELECT doc_id, place, names, head_names,
           0::BIGINT AS used, 0 AS n_labels, 0::BIGINT AS n_cells, []::INTEGER[] AS cols
    FROM headed WHERE follows
    UNION ALL
    SELECT step.doc_id, step.place, names, head_names, coalesce(pick + 1, used) AS now_used,
           n_labels + coalesce(name = head_names[len(cols) + 1]
                               AND NOT regexp_full_match(name, 'col_[0-9]+'), false)::INTEGER AS now_labels,
           n_cells + coalesce(n, 0) AS now_cells, list_append(cols, pick::INTEGER) AS now_cols
    FROM (SELECT *, names[pick + 1] AS name
          FROM (SELECT *, unnest(list_append(range(used, len(names)), NULL)) AS pick FROM partial
                WHERE len(cols) < len(head_names))) AS step
    LEFT JOIN overlap
      ON overlap.doc_id = step.doc_id AND overlap.place = step.place AND head_col = len(cols) AND own_col = pick
    QUALIFY row_number() OVER (
        PARTITION BY step.doc_id, step.place, now_used ORDER BY now_labels DESC, now_cells DESC, now_cols) = 1
), best AS (
    SELECT doc_id, place, first(cols ORDER BY n_labels DESC, n_cells DESC, cols) AS cols
    FROM partial WHERE len(cols) = len(head_names) GROUP BY ALL
)
SELECT doc_id, page, table_no, head[1] AS head_page, head[2] AS head_table_no, head_labels AS labels,
       labels AS own_labels, records, coalesce(cols, range(len(names)))::INTEGER[] AS source_cols
FROM headed LEFT JOIN best USING (doc_id, place)
