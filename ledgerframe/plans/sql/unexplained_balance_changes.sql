WITH seen AS (SELECT DISTINCT address, block, balance FROM accounts),
pairs AS (SELECT address, lag(block) OVER w AS p, block AS q, balance - lag(balance) OVER w AS change FROM seen WINDOW w AS (PARTITION BY address ORDER BY block)),
paid AS (
  SELECT pairs.*, coalesce((SELECT sum(amount) FROM rewards r WHERE r.account = pairs.address AND r.block > p AND r.block <= q), 0) AS rewarded
  FROM pairs WHERE p IS NOT NULL
)
SELECT address, p AS from_block, q AS to_block, change / 1e8 AS change_hnt, CAST(rewarded AS DOUBLE) / 1e8 AS rewards_hnt, CAST(change - rewarded AS DOUBLE) / 1e8 AS unexplained_hnt
FROM paid WHERE change <> rewarded
