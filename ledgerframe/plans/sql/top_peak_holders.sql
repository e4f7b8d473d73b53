-- The 100 accounts with the highest peak balance up to 2024-02-01.
WITH b AS (SELECT height, epoch_us("timestamp") AS us FROM blocks),
cut AS (SELECT (SELECT height FROM b WHERE b.us <= (DATE '2024-02-01' - DATE '1970-01-01') * 86400000000
                ORDER BY b.us DESC, height DESC LIMIT 1) AS c),
rows_ AS (SELECT a.address, a.block, a.balance FROM accounts a, cut WHERE a.block <= cut.c AND a.balance > 0),
pk AS (SELECT address, max(balance) AS peak FROM rows_ GROUP BY address),
pb AS (SELECT pk.address, pk.peak, min(r.block) AS peak_block FROM pk JOIN rows_ r ON r.address = pk.address AND r.balance = pk.peak
       GROUP BY 1, 2),
tot AS (SELECT sum(peak) AS t FROM pk),
rk AS (SELECT *, row_number() OVER (ORDER BY peak DESC, address) AS rank FROM pb)
SELECT CAST(rank AS INTEGER) AS rank, address, peak / 1e8 AS hnt, peak_block, CAST(peak AS DOUBLE) / CAST(tot.t AS DOUBLE) AS share
FROM rk, tot WHERE rank <= 100
