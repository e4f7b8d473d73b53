-- Per non-NULL gateway, rewards in the week before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-03') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
)
SELECT gateway, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,0)) AS amount,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt
FROM rewards, sp WHERE gateway IS NOT NULL AND block BETWEEN sp.lo AND sp.hi
GROUP BY gateway
