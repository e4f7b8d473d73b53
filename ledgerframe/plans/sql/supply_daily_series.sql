-- Supply at every date from 2023-11-01 to 2024-03-01.
WITH dates AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
cut AS (SELECT date, (SELECT height FROM b WHERE b.us <= (date - DATE '1970-01-01') * 86400000000
                      ORDER BY b.us DESC, height DESC LIMIT 1) AS block FROM dates),
peaks AS (SELECT cut.date, a.address, max(a.balance) AS p
          FROM cut JOIN accounts a ON a.block <= cut.block AND a.balance > 0 GROUP BY 1, 2),
tot AS (SELECT date, sum(p) AS s FROM peaks GROUP BY date)
SELECT cut.date, cut.block,
       CASE WHEN cut.block IS NULL THEN NULL ELSE COALESCE(CAST(tot.s AS DOUBLE) / 1e8, 0.0) END AS hnt
FROM cut LEFT JOIN tot USING (date)
