-- The three reward shares as numbers.
SELECT (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'securities_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS securities_percent,
       (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'consensus_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS consensus_percent,
       (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'poc_challengers_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS poc_challengers_percent
