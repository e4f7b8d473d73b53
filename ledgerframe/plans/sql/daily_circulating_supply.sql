-- What accounts held at every date from 2023-11-01 to 2024-03-01, by their latest snapshots.
WITH dates AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
cut AS (SELECT date, (SELECT height FROM b WHERE b.us <= (date - DATE '1970-01-01') * 86400000000
                      ORDER BY b.us DESC, height DESC LIMIT 1) AS block FROM dates),
snapshots AS (SELECT DISTINCT * FROM accounts),
held AS (SELECT cut.date, s.* FROM cut JOIN snapshots s ON s.block <= cut.block
         QUALIFY row_number() OVER (PARTITION BY cut.date, s.address ORDER BY s.block DESC) = 1),
tot AS (SELECT date, count(*) FILTER (balance > 0) AS holders,
               sum(greatest(balance, 0)) AS hnt, sum(greatest(security_balance, 0)) AS hst,
               sum(greatest(staked_balance, 0)) AS staked_hnt, sum(greatest(mobile_balance, 0)) AS mobile,
               sum(greatest(iot_balance, 0)) AS iot, sum(greatest(dc_balance, 0)) AS dc
        FROM held GROUP BY date)
SELECT cut.date, cut.block,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(holders, 0) END AS holders,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(CAST(hnt AS DOUBLE) / 1e8, 0.0) END AS hnt,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(CAST(hst AS DOUBLE) / 1e8, 0.0) END AS hst,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(CAST(staked_hnt AS DOUBLE) / 1e8, 0.0) END AS staked_hnt,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(CAST(mobile AS DOUBLE) / 1e8, 0.0) END AS mobile,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(CAST(iot AS DOUBLE) / 1e8, 0.0) END AS iot,
       CASE WHEN cut.block IS NOT NULL THEN COALESCE(dc, 0) END AS dc
FROM cut LEFT JOIN tot USING (date)
