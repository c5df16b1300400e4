-- Coin-in, coin-out and win, as places 1 to 3, in every row of the tables that print them beside a game theme.
SELECT * EXCLUDE (names, found), list_position(found, col_idx + 1) AS place
FROM (
    SELECT *, list_transform(labels, lambda label: if(lower(label) = 'net win', 'win', lower(label))) AS names,
           list_transform(['coin-in', 'coin-out', 'win'], lambda name: list_position(names, name)) AS found
    FROM summed_cells
)
WHERE list_has_all(names, ['game theme', 'coin-in', 'coin-out', 'win']) AND place IS NOT NULL
