-- Per account and reward type, valued rewards from 2024-01-01 to 2024-02-01.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-01') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-02-01') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
pb AS (SELECT DISTINCT block AS pblock FROM oracle_prices),
r2 AS (SELECT r.*, pb.pblock FROM rewards r ASOF LEFT JOIN pb ON r.block >= pb.pblock),
v AS (
    SELECT r2.block, r2.time, r2.transaction_hash, r2.account, r2.gateway, r2.amount,
           o.block AS price_block, o.price
    FROM r2 LEFT JOIN oracle_prices o ON o.block = r2.pblock
)
SELECT account, CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
       count(*) AS entries,
       count(*) FILTER (WHERE price IS NULL) AS unpriced,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt,
       COALESCE(sum((amount / 1e8) * (price / 1e8)) FILTER (WHERE price IS NOT NULL), 0.0) AS usd
FROM v, sp WHERE v.block BETWEEN sp.lo AND sp.hi
GROUP BY 1, 2
