-- The role of every row on its grid's cheapest path.
WITH RECURSIVE emitted AS MATERIALIZED (
    SELECT doc_id, page, table_no, row_idx, role, sum(cost)::BIGINT AS own_cost
    FROM (SELECT *, unnest(range(1, 6)) AS trait, unnest(levels) AS level FROM row_traits)
    JOIN role_costs USING (trait, level) GROUP BY ALL
), paths AS (
    SELECT doc_id, page, table_no, 0 AS row_idx, 0::BIGINT AS above, 0::BIGINT AS spent, []::BIGINT[] AS path
    FROM row_traits WHERE row_idx = 0
    UNION ALL
    SELECT doc_id, page, table_no, row_idx + 1, emitted.role, spent + cost + own_cost, list_append(path, emitted.role)
    FROM paths JOIN emitted USING (doc_id, page, table_no, row_idx)
    JOIN role_costs ON trait = 0 AND level = above AND role_costs.role = emitted.role
    QUALIFY row_number() OVER (PARTITION BY doc_id, page, table_no, emitted.role ORDER BY spent + cost, above) = 1
)
SELECT doc_id, page, table_no, unnest(range(len(path)))::INTEGER AS row_idx,
       ['data', 'header', 'title', 'wrap', 'total', 'blank'][unnest(path)] AS role
FROM (SELECT doc_id, page, table_no, first(path ORDER BY row_idx DESC, spent, above) AS path FROM paths GROUP BY ALL)
