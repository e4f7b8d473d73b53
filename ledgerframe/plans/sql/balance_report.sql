-- The busiest account's peak balances during the day before each requested date.
WITH req AS (SELECT * FROM (VALUES (1, DATE '2023-11-01'), (2, DATE '2023-12-01'), (3, DATE '2024-01-01'),
                                   (4, DATE '2024-02-01'), (5, DATE '2024-03-01'), (6, DATE '2024-01-19')) v(ordinal, date)),
acct AS (SELECT address FROM accounts GROUP BY address ORDER BY count(*) DESC, address LIMIT 1),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
sp AS (SELECT ordinal, date,
        (SELECT height FROM b WHERE b.us >= ((date - 1) - DATE '1970-01-01') * 86400000000 ORDER BY b.us, height LIMIT 1) AS lo,
        (SELECT height FROM b WHERE b.us <= (date - DATE '1970-01-01') * 86400000000 ORDER BY b.us DESC, height DESC LIMIT 1) AS hi
       FROM req),
m AS (
    SELECT sp.ordinal, greatest(0, max(dc_balance)) AS dc,
           greatest(0, max(balance)) / 1e8 AS hnt,
           greatest(0, max(mobile_balance)) / 1e8 AS mobile,
           greatest(0, max(iot_balance)) / 1e8 AS iot,
           greatest(0, max(security_balance)) / 1e8 AS hst,
           greatest(0, max(staked_balance)) / 1e8 AS staked_hnt
    FROM sp JOIN accounts a ON a.address = (SELECT address FROM acct) AND a.block > sp.lo AND a.block <= sp.hi
    GROUP BY sp.ordinal
),
j AS (SELECT sp.*, m.* EXCLUDE (ordinal), sp.lo IS NOT NULL AND sp.hi IS NOT NULL AS ok FROM sp LEFT JOIN m USING (ordinal))
SELECT CAST(ordinal AS INTEGER) AS ordinal, date, lo AS block,
       CASE WHEN ok THEN COALESCE(dc, 0) END AS dc,
       CASE WHEN ok THEN COALESCE(hnt, 0.0) END AS hnt,
       CASE WHEN ok THEN COALESCE(mobile, 0.0) END AS mobile,
       CASE WHEN ok THEN COALESCE(iot, 0.0) END AS iot,
       CASE WHEN ok THEN COALESCE(hst, 0.0) END AS hst,
       CASE WHEN ok THEN COALESCE(staked_hnt, 0.0) END AS staked_hnt
FROM j
