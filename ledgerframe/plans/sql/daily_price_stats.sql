-- Per UTC day of the price block: the oracle price path.
WITH p AS (SELECT o.block, o.price, DATE '1970-01-01' + CAST(epoch_us(b."timestamp") // 86400000000 AS INTEGER) AS day
           FROM oracle_prices o JOIN blocks b ON b.height = o.block),
f AS (SELECT day, min(block) AS fb, max(block) AS lb FROM p GROUP BY day)
SELECT p.day, count(*) AS updates, count(DISTINCT p.block) AS distinct_blocks,
       min(p.price) FILTER (WHERE p.block = f.fb) / 1e8 AS open,
       max(p.price) FILTER (WHERE p.block = f.lb) / 1e8 AS close,
       min(p.price) / 1e8 AS low, max(p.price) / 1e8 AS high
FROM p JOIN f USING (day) GROUP BY p.day
