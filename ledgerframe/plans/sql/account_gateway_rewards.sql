-- Per account and gateway, rewards in the 31 days from 2024-01-01.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-01') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-02-01') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
)
SELECT account, gateway, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,0)) AS amount,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt, min(block) AS first_block, max(block) AS last_block
FROM rewards, sp WHERE block BETWEEN sp.lo AND sp.hi
GROUP BY account, gateway
