-- The busiest account's valued rewards from 2024-01-01 to 2024-01-08.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-01') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-08') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
acct AS (SELECT account FROM rewards GROUP BY account ORDER BY count(*) DESC, account LIMIT 1),
pb AS (SELECT DISTINCT block AS pblock FROM oracle_prices),
r2 AS (SELECT r.*, pb.pblock FROM rewards r ASOF LEFT JOIN pb ON r.block >= pb.pblock),
v AS (
    SELECT r2.block, r2.time, r2.transaction_hash, r2.account, r2.gateway, r2.amount,
           o.block AS price_block, o.price
    FROM r2 LEFT JOIN oracle_prices o ON o.block = r2.pblock
)
SELECT v.block, to_timestamp(v.time) AS "timestamp",
       CASE WHEN gateway = '1Wh4bh' THEN 'securities' ELSE 'validator' END AS reward_type,
       transaction_hash,
       CASE WHEN gateway = '1Wh4bh' THEN NULL ELSE gateway END AS validator,
       amount / 1e8 AS hnt,
       price / 1e8 AS usd_oracle_price,
       (amount / 1e8) * (price / 1e8) AS usd_amount
FROM v, sp
WHERE v.account = (SELECT account FROM acct) AND v.block BETWEEN sp.lo AND sp.hi
