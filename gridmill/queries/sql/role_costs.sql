-- The learned cost of each level of each trait under each role. Trait 0 is the role above, with level 0 for none.
WITH observed AS (
    SELECT trait, level, known AS role, count(*) AS n
    FROM (
        SELECT known, unnest(range(6)) AS trait, unnest(list_prepend(above, levels)) AS level
        FROM (SELECT *, lag(known, 1, 0) OVER (PARTITION BY doc_id, page, table_no ORDER BY row_idx) AS above
              FROM row_traits)
        WHERE known IS NOT NULL
    )
    GROUP BY ALL
), possible AS (
    SELECT *, unnest(range(1, 7)) AS role
    FROM (SELECT trait, unnest(range([7, 484, 8, 4, 3, 2][trait + 1])) AS level FROM range(6) AS traits(trait))
), smoothed AS (
    SELECT trait, level, role,
           coalesce(n, 0) + if(trait = 0 AND role NOT IN (SELECT role FROM observed), 1e-99, 1e-1) AS weight
    FROM possible LEFT JOIN observed USING (trait, level, role)
)
SELECT trait, level, role,
       round(1000 * ln(sum(weight) OVER (PARTITION BY trait, if(trait = 0, level, role)) / weight))::BIGINT AS cost
FROM smoothed
