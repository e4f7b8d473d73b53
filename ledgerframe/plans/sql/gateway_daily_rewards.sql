-- Per gateway and UTC day, for non-NULL gateways.
SELECT gateway, DATE '1970-01-01' + CAST(time // 86400 AS INTEGER) AS day, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,0)) AS amount,
       CAST(sum(amount) AS DOUBLE) / 1e8 AS hnt, count(DISTINCT account) AS accounts
FROM rewards WHERE gateway IS NOT NULL GROUP BY 1, 2
