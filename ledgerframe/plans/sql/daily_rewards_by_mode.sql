-- Per UTC day and inventory mode, rewards of inventory gateways.
SELECT DATE '1970-01-01' + CAST(time // 86400 AS INTEGER) AS day, g.mode, count(*) AS entries, count(DISTINCT r.gateway) AS gateways,
       CAST(sum(r.amount) AS DOUBLE) / 1e8 AS hnt
FROM rewards r JOIN gateway_inventory g ON g.address = r.gateway
GROUP BY 1, 2
