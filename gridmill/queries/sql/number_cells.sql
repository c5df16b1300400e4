-- Each run of digits is first reduced to a single 0.
SELECT *
FROM filled_cells
WHERE regexp_full_match(
    regexp_replace(translate(cell, ',()', ''), '\p{Nd}+(_\p{Nd}+)*', '0', 'g'),
    '{SPACE}*[+-]?((0\.?0?|\.0)([eE][+-]?0)?|(?i:inf|infinity|nan)){SPACE}*')
