-- Ranks over all holders of every date; each point of the curve runs straight between two holders.
WITH dates AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2023-11-01', DATE '2024-03-02', INTERVAL 1 DAY) t(d)),
cuts AS (SELECT date, (SELECT arg_max(height, (epoch_us(timestamp), height)) FROM blocks WHERE epoch_us(timestamp) <= epoch_us(CAST(date AS TIMESTAMP))) AS block FROM dates),
held AS (
  SELECT date, address, arg_max(balance, a.block) AS balance
  FROM cuts JOIN accounts a ON a.block <= cuts.block GROUP BY date, address
),
ranked AS (SELECT date, CAST(balance AS HUGEINT) AS x, row_number() OVER (PARTITION BY date ORDER BY balance) AS i, count(*) OVER (PARTITION BY date) AS n FROM held WHERE balance > 0),
figures AS (
  SELECT date, max(n) AS n, CAST(sum(x) AS DOUBLE) AS total, CAST(sum(i * x) AS DOUBLE) AS weighed,
    CAST(sum(x * greatest(0, least(100, 50 * n - 100 * (i - 1)))) AS DOUBLE) / 100 AS p50,
    CAST(sum(x * greatest(0, least(100, 90 * n - 100 * (i - 1)))) AS DOUBLE) / 100 AS p90,
    CAST(sum(x * greatest(0, least(100, 99 * n - 100 * (i - 1)))) AS DOUBLE) / 100 AS p99
  FROM ranked GROUP BY date
)
SELECT cuts.date, block, CASE WHEN block IS NOT NULL THEN coalesce(n, 0) END AS holders, CASE WHEN block IS NOT NULL THEN coalesce(total / 1e8, 0) END AS hnt,
  2 * weighed / (n * total) - (n + 1) / n AS gini, p50 / total AS poorest_50, p90 / total AS poorest_90, p99 / total AS poorest_99
FROM cuts LEFT JOIN figures USING (date)
