-- The hex report for every date from 2023-11-02 to 2024-03-01, one-day look-back.
WITH dates AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-11-02', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
sp AS (
    SELECT date,
        (SELECT height FROM b WHERE b.us >= ((date - 1) - DATE '1970-01-01') * 86400000000
         ORDER BY b.us, height LIMIT 1) AS lo,
        (SELECT height FROM b WHERE b.us <= (date - DATE '1970-01-01') * 86400000000
         ORDER BY b.us DESC, height DESC LIMIT 1) AS hi
    FROM dates
),
ok AS (SELECT * FROM sp WHERE lo IS NOT NULL AND hi IS NOT NULL),
gt AS (SELECT ok.date, r.gateway, sum(r.amount) AS a FROM ok JOIN rewards r ON r.block BETWEEN ok.lo AND ok.hi
       WHERE r.gateway IS NOT NULL GROUP BY 1, 2),
hx AS (SELECT location_hex AS hex, count(*) AS count FROM gateway_inventory WHERE location_hex IS NOT NULL GROUP BY 1),
am AS (SELECT gt.date, g.location_hex AS hex, sum(gt.a) AS a FROM gt JOIN gateway_inventory g ON g.address = gt.gateway
       WHERE g.location_hex IS NOT NULL GROUP BY 1, 2)
SELECT ok.date, hx.hex, COALESCE(CAST(am.a AS DOUBLE) / 1e8, 0.0) AS amount, hx.count
FROM ok CROSS JOIN hx LEFT JOIN am ON am.date = ok.date AND am.hex = hx.hex
