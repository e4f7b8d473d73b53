-- Consecutive blocks more than an hour apart.
WITH b AS (SELECT height, "timestamp" AS ts, epoch_us("timestamp") AS us FROM blocks)
SELECT prev.height AS from_height, cur.height AS to_height, prev.ts AS from_ts, cur.ts AS to_ts,
       (cur.us - prev.us) / 1e6 AS gap_seconds
FROM b cur JOIN b prev ON prev.height = cur.height - 1
WHERE cur.us - prev.us > 3600000000
