-- Every account's peak balances during the day before every date 2023-11-02 to 2024-03-01.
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
addrs AS (SELECT DISTINCT address FROM accounts),
m AS (
    SELECT a.address, sp.date, greatest(0, max(dc_balance)) AS dc,
           greatest(0, max(balance)) / 1e8 AS hnt,
           greatest(0, max(mobile_balance)) / 1e8 AS mobile,
           greatest(0, max(iot_balance)) / 1e8 AS iot,
           greatest(0, max(security_balance)) / 1e8 AS hst,
           greatest(0, max(staked_balance)) / 1e8 AS staked_hnt
    FROM sp JOIN accounts a ON a.block > sp.lo AND a.block <= sp.hi
    GROUP BY 1, 2
),
j AS (SELECT addrs.address, sp.date, sp.lo, m.* EXCLUDE (address, date), sp.lo IS NOT NULL AND sp.hi IS NOT NULL AS ok
      FROM addrs CROSS JOIN sp LEFT JOIN m ON m.address = addrs.address AND m.date = sp.date)
SELECT address, date, lo AS block,
       CASE WHEN ok THEN COALESCE(dc, 0) END AS dc,
       CASE WHEN ok THEN COALESCE(hnt, 0.0) END AS hnt,
       CASE WHEN ok THEN COALESCE(mobile, 0.0) END AS mobile,
       CASE WHEN ok THEN COALESCE(iot, 0.0) END AS iot,
       CASE WHEN ok THEN COALESCE(hst, 0.0) END AS hst,
       CASE WHEN ok THEN COALESCE(staked_hnt, 0.0) END AS staked_hnt
FROM j
