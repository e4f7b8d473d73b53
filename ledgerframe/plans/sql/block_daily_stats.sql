-- Per UTC day: block count, heights and gaps to the previous height.
WITH b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
g AS (SELECT cur.height, cur.us, (cur.us - prev.us) / 1e6 AS gap FROM b cur JOIN b prev ON prev.height = cur.height - 1),
c AS (SELECT us // 86400000000 AS d, count(*) AS blocks, min(height) AS first_height, max(height) AS last_height FROM b GROUP BY 1),
s AS (SELECT us // 86400000000 AS d, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap FROM g GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(c.d AS INTEGER) AS day, blocks, first_height, last_height, min_gap, max_gap, mean_gap
FROM c LEFT JOIN s USING (d)
