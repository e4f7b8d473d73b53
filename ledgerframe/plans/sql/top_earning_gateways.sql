-- The 100 gateways that earned most in the week before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-03') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
t AS (SELECT gateway, sum(amount) AS a FROM rewards, sp
      WHERE gateway IS NOT NULL AND gateway <> '1Wh4bh' AND block BETWEEN sp.lo AND sp.hi GROUP BY gateway),
r AS (SELECT gateway, a, row_number() OVER (ORDER BY a DESC, gateway) AS rank FROM t)
SELECT CAST(r.rank AS INTEGER) AS rank, r.gateway, g.owner, g.location_hex, CAST(r.a AS DOUBLE) / 1e8 AS hnt
FROM r LEFT JOIN gateway_inventory g ON g.address = r.gateway
WHERE r.rank <= 100
