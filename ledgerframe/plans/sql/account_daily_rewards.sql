-- Per account and UTC day: valued reward entries, tokens and USD.
WITH pb AS (SELECT DISTINCT block AS pblock FROM oracle_prices),
r2 AS (SELECT r.*, pb.pblock FROM rewards r ASOF LEFT JOIN pb ON r.block >= pb.pblock),
v AS (
    SELECT r2.block, r2.time, r2.transaction_hash, r2.account, r2.gateway, r2.amount,
           o.block AS price_block, o.price
    FROM r2 LEFT JOIN oracle_prices o ON o.block = r2.pblock
)
SELECT account, DATE '1970-01-01' + CAST(time // 86400 AS INTEGER) AS day,
       count(*) AS entries,
       count(*) FILTER (WHERE price IS NULL) AS unpriced,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt,
       COALESCE(sum((amount / 1e8) * (price / 1e8)) FILTER (WHERE price IS NOT NULL), 0.0) AS usd,
       COALESCE(CAST(sum(amount) FILTER (WHERE gateway = '1Wh4bh') AS DOUBLE) / 1e8, 0.0) AS securities_hnt
FROM v GROUP BY 1, 2
