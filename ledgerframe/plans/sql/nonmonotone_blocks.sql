-- Blocks whose timestamp does not advance past the previous height's.
WITH b AS (SELECT height, "timestamp" AS ts, epoch_us("timestamp") AS us FROM blocks)
SELECT cur.height, cur.ts AS "timestamp", prev.ts AS prev_timestamp, (cur.us - prev.us) / 1e6 AS delta_seconds
FROM b cur JOIN b prev ON prev.height = cur.height - 1
WHERE cur.us <= prev.us
