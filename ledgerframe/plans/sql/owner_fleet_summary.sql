-- Per owner: fleet, status mix and rewards in the week before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-03') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
sel AS (SELECT gateway, account, amount FROM rewards, sp WHERE gateway IS NOT NULL AND block BETWEEN sp.lo AND sp.hi),
per AS (SELECT g.address, sum(sel.amount) AS total, sum(sel.amount) FILTER (WHERE sel.account = g.owner) AS credited
        FROM gateway_inventory g JOIN sel ON sel.gateway = g.address GROUP BY g.address)
SELECT g.owner, count(*) AS gateways,
       count(*) FILTER (WHERE s.online = 'online') AS online,
       count(*) FILTER (WHERE s.online = 'offline') AS offline,
       count(*) FILTER (WHERE s.online IS NULL OR s.online NOT IN ('online', 'offline')) AS unknown,
       count(*) FILTER (WHERE g.location IS NOT NULL) AS located,
       CAST(COALESCE(sum(per.total), 0) AS DOUBLE) / 1e8 AS hnt,
       CAST(COALESCE(sum(per.credited), 0) AS DOUBLE) / 1e8 AS credited_hnt
FROM gateway_inventory g
LEFT JOIN per ON per.address = g.address
LEFT JOIN gateway_status s ON s.address = g.address
GROUP BY g.owner
