-- Gateways per UTC day of their first block and mode.
SELECT DATE '1970-01-01' + CAST(epoch_us(b."timestamp") // 86400000000 AS INTEGER) AS day, g.mode, count(*) AS gateways
FROM gateway_inventory g LEFT JOIN blocks b ON b.height = g.first_block
GROUP BY 1, 2
