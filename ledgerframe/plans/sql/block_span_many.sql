-- Block spans for every date from 2023-11-01 to 2024-03-01 and day counts -7, -1, 0, 1, 7.
WITH dates AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 DAY) t(d)),
req AS (SELECT date AS start, n AS days, least(date, date + n) AS dlo, greatest(date, date + n) AS dhi
        FROM dates CROSS JOIN (VALUES (-7), (-1), (0), (1), (7)) v(n)),
b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks)
SELECT start, CAST(days AS INTEGER) AS days,
    (SELECT height FROM b WHERE b.us >= (dlo - DATE '1970-01-01') * 86400000000 ORDER BY b.us, height LIMIT 1) AS low,
    (SELECT height FROM b WHERE b.us <= (dhi - DATE '1970-01-01') * 86400000000 ORDER BY b.us DESC, height DESC LIMIT 1) AS high
FROM req
