-- Per UTC day, accounts with at least one percent of the day's rewards (exact).
WITH a AS (SELECT DATE '1970-01-01' + CAST(time // 86400 AS INTEGER) AS day, account, sum(amount) AS s FROM rewards GROUP BY 1, 2),
t AS (SELECT day, sum(s) AS total FROM a GROUP BY day)
SELECT a.day, a.account, CAST(a.s AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM a JOIN t USING (day)
WHERE t.total > 0 AND CAST(a.s AS DOUBLE) / CAST(t.total AS DOUBLE) >= 0.01
