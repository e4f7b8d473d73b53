-- Network reward summary for the day before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-09') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
e AS (SELECT time, sum(amount) AS a FROM rewards, sp WHERE block BETWEEN sp.lo AND sp.hi GROUP BY time),
st AS (
    SELECT COALESCE(CAST(min(a) AS DOUBLE) / 1e8, 0.0) AS min,
           COALESCE(CAST(max(a) AS DOUBLE) / 1e8, 0.0) AS max,
           COALESCE(CAST(sum(a) AS DOUBLE) / 1e8, 0.0) AS total,
           COALESCE(quantile_cont(CAST(a AS DOUBLE), 0.5) / 1e8, 0.0) AS median,
           COALESCE(stddev_samp(CAST(a AS DOUBLE)) / 1e8, 0.0) AS stddev
    FROM e
),
sh AS (SELECT (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'securities_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS s, (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'consensus_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS c,
              (SELECT CAST(trim(value) AS DOUBLE) FROM vars_inventory
     WHERE name = 'poc_challengers_percent' AND regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS p),
onl AS (SELECT count(*) AS n FROM gateway_status WHERE online = 'online')
SELECT sh.s AS securities_percent, sh.c AS consensus_percent, onl.n AS hotspots_online,
       CASE WHEN onl.n = 0 THEN NULL ELSE (st.total / 1) * (1 - sh.c - sh.s - sh.p) / onl.n END AS hotspot_avg_rewards,
       struct_pack(min := st.min, max := st.max, total := st.total, median := st.median, stddev := st.stddev) AS rewards
FROM st, sh, onl
