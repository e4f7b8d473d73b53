-- Every reward with the price rows at the greatest price block at or below its block.
WITH pb AS (SELECT DISTINCT block AS pblock FROM oracle_prices),
r2 AS (SELECT r.*, pb.pblock FROM rewards r ASOF LEFT JOIN pb ON r.block >= pb.pblock),
v AS (
    SELECT r2.block, r2.time, r2.transaction_hash, r2.account, r2.gateway, r2.amount,
           o.block AS price_block, o.price
    FROM r2 LEFT JOIN oracle_prices o ON o.block = r2.pblock
)
SELECT block, time, transaction_hash, account, gateway, amount, price_block, price FROM v
