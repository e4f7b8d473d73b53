-- Per cell, gateways by status.
SELECT g.location_hex AS hex, count(*) AS gateways,
       count(*) FILTER (WHERE s.online = 'online') AS online,
       count(*) FILTER (WHERE s.online = 'offline') AS offline,
       count(*) FILTER (WHERE s.online IS NULL OR s.online NOT IN ('online', 'offline')) AS unknown,
       CAST(count(*) FILTER (WHERE s.online = 'online') AS DOUBLE) / count(*) AS online_share
FROM gateway_inventory g LEFT JOIN gateway_status s ON s.address = g.address
WHERE g.location_hex IS NOT NULL
GROUP BY g.location_hex
