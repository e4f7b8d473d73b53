-- Supply (sum of all-time peak positive balances) at six requested dates.
WITH req AS (SELECT * FROM (VALUES (1, DATE '2024-01-01'), (2, DATE '2023-12-01'), (3, DATE '2024-01-18'),
                                   (4, DATE '2024-01-18'), (5, DATE '2024-02-29'), (6, DATE '2023-10-01')) v(ordinal, date)),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
cut AS (SELECT ordinal, date,
        (SELECT height FROM b WHERE b.us <= (date - DATE '1970-01-01') * 86400000000
         ORDER BY b.us DESC, height DESC LIMIT 1) AS block FROM req)
SELECT CAST(ordinal AS INTEGER) AS ordinal, date, block,
       CASE WHEN block IS NULL THEN NULL ELSE COALESCE((
           SELECT CAST(sum(p) AS DOUBLE) / 1e8 FROM (
               SELECT max(balance) AS p FROM accounts a WHERE a.block <= cut.block AND a.balance > 0 GROUP BY address))
       , 0.0) END AS hnt
FROM cut
