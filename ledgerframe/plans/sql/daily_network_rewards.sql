-- The network report for every date from 2023-11-02 to 2024-03-01, one-day look-back.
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
e AS (SELECT sp.date, r.time, sum(r.amount) AS a FROM sp JOIN rewards r ON r.block BETWEEN sp.lo AND sp.hi GROUP BY 1, 2),
st AS (
    SELECT date,
           CAST(min(a) AS DOUBLE) / 1e8 AS min, CAST(max(a) AS DOUBLE) / 1e8 AS max,
           CAST(sum(a) AS DOUBLE) / 1e8 AS total, quantile_cont(CAST(a AS DOUBLE), 0.5) / 1e8 AS median,
           stddev_samp(CAST(a AS DOUBLE)) / 1e8 AS stddev
    FROM e GROUP BY date
),
sh AS (SELECT (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'securities_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS s, (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'consensus_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS c,
              (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'poc_challengers_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS p),
onl AS (SELECT count(*) AS n FROM gateway_status WHERE online = 'online')
SELECT sp.date, COALESCE(st.min, 0.0) AS min, COALESCE(st.max, 0.0) AS max, COALESCE(st.total, 0.0) AS total,
       COALESCE(st.median, 0.0) AS median, COALESCE(st.stddev, 0.0) AS stddev, onl.n AS hotspots_online,
       CASE WHEN onl.n = 0 THEN NULL ELSE COALESCE(st.total, 0.0) * (1 - sh.c - sh.s - sh.p) / onl.n END AS hotspot_avg_rewards
FROM sp LEFT JOIN st USING (date), sh, onl
WHERE sp.lo IS NOT NULL AND sp.hi IS NOT NULL
