WITH paid AS (SELECT DISTINCT gateway, time FROM rewards WHERE gateway IS NOT NULL AND gateway <> '1Wh4bh'),
sizes AS (SELECT gateway, count(*) AS n FROM paid GROUP BY gateway HAVING count(*) >= 48),
pairs AS (
  SELECT a.gateway AS gateway_a, b.gateway AS gateway_b, count(*) AS shared
  FROM paid a JOIN paid b ON a.time = b.time AND a.gateway < b.gateway GROUP BY ALL
)
SELECT gateway_a, gateway_b, shared, a.n + b.n - shared AS combined, shared / (a.n + b.n - shared) AS overlap
FROM pairs JOIN sizes a ON a.gateway = gateway_a JOIN sizes b ON b.gateway = gateway_b
WHERE 5 * shared >= 4 * (a.n + b.n - shared)
