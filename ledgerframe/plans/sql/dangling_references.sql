-- Referencing rows and distinct values with no match, per reference.
WITH refs AS (
    SELECT 'rewards_gateway' AS relation, gateway AS k FROM rewards
        WHERE gateway IS NOT NULL AND gateway <> '1Wh4bh' AND gateway NOT IN (SELECT address FROM gateway_inventory)
    UNION ALL SELECT 'rewards_block', CAST(block AS VARCHAR) FROM rewards WHERE block NOT IN (SELECT height FROM blocks)
    UNION ALL SELECT 'accounts_block', CAST(block AS VARCHAR) FROM accounts WHERE block NOT IN (SELECT height FROM blocks)
    UNION ALL SELECT 'prices_block', CAST(block AS VARCHAR) FROM oracle_prices WHERE block NOT IN (SELECT height FROM blocks)
    UNION ALL SELECT 'inventory_location', location FROM gateway_inventory
        WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM locations)
    UNION ALL SELECT 'inventory_status', address FROM gateway_inventory WHERE address NOT IN (SELECT address FROM gateway_status)
    UNION ALL SELECT 'status_inventory', address FROM gateway_status WHERE address NOT IN (SELECT address FROM gateway_inventory)
    UNION ALL SELECT 'inventory_owner', owner FROM gateway_inventory
        WHERE owner IS NOT NULL AND owner NOT IN (SELECT address FROM accounts)
),
names AS (SELECT * FROM (VALUES ('rewards_gateway'), ('rewards_block'), ('accounts_block'), ('prices_block'),
          ('inventory_location'), ('inventory_status'), ('status_inventory'), ('inventory_owner')) v(relation))
SELECT names.relation, count(refs.k) AS rows, count(DISTINCT refs.k) AS unmatched
FROM names LEFT JOIN refs USING (relation)
GROUP BY names.relation
