-- Squared deviations are taken in base units of whole days, day by day.
WITH daily AS (SELECT gateway, CAST(floor(time / 86400.0) AS BIGINT) AS day, CAST(sum(amount) AS DOUBLE) AS x FROM rewards WHERE gateway IS NOT NULL AND gateway <> '1Wh4bh' GROUP BY ALL),
calendar AS (SELECT DISTINCT CAST(floor(time / 86400.0) AS BIGINT) AS day FROM rewards),
series AS (
  SELECT g.gateway, c.day, coalesce(x, 0) AS x
  FROM (SELECT gateway, min(day) AS first FROM daily GROUP BY gateway) g JOIN calendar c ON c.day >= g.first LEFT JOIN daily d ON d.gateway = g.gateway AND d.day = c.day
),
splits AS (
  SELECT gateway, day, count(*) OVER a AS k, count(*) OVER b AS n, var_pop(x) OVER a * count(*) OVER a AS before, var_pop(x) OVER c * count(*) OVER c AS after, var_pop(x) OVER b * count(*) OVER b AS whole, avg(x) OVER a AS low, avg(x) OVER c AS high
  FROM series
  WINDOW a AS (PARTITION BY gateway ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), b AS (PARTITION BY gateway), c AS (PARTITION BY gateway ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (SELECT gateway, day, low, high, 1 - (before + after) / whole AS explained FROM splits WHERE k >= 7 AND n - k >= 7 AND whole > 0)
SELECT gateway, DATE '1970-01-01' + CAST(day AS INTEGER) AS shift_day, low / 1e8 AS before_hnt, high / 1e8 AS after_hnt, explained
FROM best WHERE explained >= 0.5 QUALIFY row_number() OVER (PARTITION BY gateway ORDER BY round(explained, 12) DESC, day) = 1
