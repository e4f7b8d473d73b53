-- Inventory gateways with no rewards in the week before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-03') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
)
SELECT g.address, g.owner, g.mode, g.location_hex, g.first_block, s.online
FROM gateway_inventory g LEFT JOIN gateway_status s ON s.address = g.address
WHERE NOT EXISTS (SELECT 1 FROM rewards r, sp WHERE r.gateway = g.address AND r.block BETWEEN sp.lo AND sp.hi)
