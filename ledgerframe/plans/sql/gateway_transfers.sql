-- Inventory gateways with rewards credited to accounts other than their current owner.
SELECT r.gateway, g.owner, count(DISTINCT r.account) AS accounts, count(*) AS entries,
       CAST(sum(r.amount) AS DOUBLE) / 1e8 AS hnt, min(r.block) AS first_block, max(r.block) AS last_block
FROM rewards r JOIN gateway_inventory g ON g.address = r.gateway
WHERE r.account IS DISTINCT FROM g.owner
GROUP BY r.gateway, g.owner
