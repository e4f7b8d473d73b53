-- Statistics of epoch totals in the week before 2024-01-10.
WITH sp AS (
    SELECT
        (SELECT height FROM blocks WHERE epoch_us("timestamp") >= ((DATE '2024-01-03') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp"), height LIMIT 1) AS lo,
        (SELECT height FROM blocks WHERE epoch_us("timestamp") <= ((DATE '2024-01-10') - DATE '1970-01-01') * 86400000000
         ORDER BY epoch_us("timestamp") DESC, height DESC LIMIT 1) AS hi
),
e AS (SELECT time, sum(amount) AS a FROM rewards, sp WHERE block BETWEEN sp.lo AND sp.hi GROUP BY time)
SELECT count(*) AS epochs,
       COALESCE(CAST(min(a) AS DOUBLE) / 1e8, 0.0) AS min,
       COALESCE(CAST(max(a) AS DOUBLE) / 1e8, 0.0) AS max,
       COALESCE(CAST(sum(a) AS DOUBLE) / 1e8, 0.0) AS total,
       COALESCE(quantile_cont(CAST(a AS DOUBLE), 0.5) / 1e8, 0.0) AS median,
       COALESCE(avg(CAST(a AS DOUBLE)) / 1e8, 0.0) AS mean,
       COALESCE(stddev_samp(CAST(a AS DOUBLE)) / 1e8, 0.0) AS stddev
FROM e
