SELECT doc_id, count(failed) AS n_failed, count(lost) AS n_lost, count(agrees) AS n_checks,
       count(*) FILTER (NOT agrees) AS n_broken,
       CASE WHEN n_failed + n_lost + n_broken > 0 THEN 'held' WHEN n_checks > 0 THEN 'verified' ELSE 'unchecked' END
           AS verdict,
       if(verdict = 'held', 0, count(logical_row)) AS n_published, count(logical_row) - n_published AS n_held
FROM (
    SELECT DISTINCT doc_id, page, table_no,
           nullif(page IS NULL OR table_no IS NULL OR decode_error IS NOT NULL, false) AS failed
    FROM raw_tables
    UNION ALL BY NAME SELECT doc_id, dropped AS lost FROM dropped_values
    UNION ALL BY NAME SELECT doc_id, agrees FROM reconcile_totals
    UNION ALL BY NAME SELECT doc_id, agrees FROM check_net_win
    UNION ALL BY NAME SELECT doc_id, logical_row FROM stitch_pages
)
GROUP BY doc_id
