-- Rewards of real gateways missing from the inventory.
SELECT gateway, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,0)) AS amount,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt, min(block) AS first_block, max(block) AS last_block,
       count(DISTINCT account) AS accounts
FROM rewards
WHERE gateway IS NOT NULL AND gateway <> '1Wh4bh'
  AND gateway NOT IN (SELECT address FROM gateway_inventory)
GROUP BY gateway
