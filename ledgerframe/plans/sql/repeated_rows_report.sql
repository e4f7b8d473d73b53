-- Rows, distinct rows, repeats and clashing keys per table.
SELECT 'blocks' AS table_name, (SELECT count(*) FROM blocks) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM blocks)) AS distinct_rows, (SELECT count(*) FROM blocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM blocks)) AS repeated, CAST((SELECT count(*) FROM (SELECT height FROM (SELECT DISTINCT * FROM blocks) GROUP BY height HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'oracle_prices' AS table_name, (SELECT count(*) FROM oracle_prices) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM oracle_prices)) AS distinct_rows, (SELECT count(*) FROM oracle_prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM oracle_prices)) AS repeated, CAST((SELECT count(*) FROM (SELECT block FROM (SELECT DISTINCT * FROM oracle_prices) GROUP BY block HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'vars_inventory' AS table_name, (SELECT count(*) FROM vars_inventory) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM vars_inventory)) AS distinct_rows, (SELECT count(*) FROM vars_inventory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vars_inventory)) AS repeated, CAST((SELECT count(*) FROM (SELECT name FROM (SELECT DISTINCT * FROM vars_inventory) GROUP BY name HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS distinct_rows, (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeated, CAST((SELECT count(*) FROM (SELECT address, block FROM (SELECT DISTINCT * FROM accounts) GROUP BY address, block HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'rewards' AS table_name, (SELECT count(*) FROM rewards) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM rewards)) AS distinct_rows, (SELECT count(*) FROM rewards) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rewards)) AS repeated, CAST(0 AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'gateway_inventory' AS table_name, (SELECT count(*) FROM gateway_inventory) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_inventory)) AS distinct_rows, (SELECT count(*) FROM gateway_inventory) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_inventory)) AS repeated, CAST((SELECT count(*) FROM (SELECT address FROM (SELECT DISTINCT * FROM gateway_inventory) GROUP BY address HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'gateway_status' AS table_name, (SELECT count(*) FROM gateway_status) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_status)) AS distinct_rows, (SELECT count(*) FROM gateway_status) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_status)) AS repeated, CAST((SELECT count(*) FROM (SELECT address FROM (SELECT DISTINCT * FROM gateway_status) GROUP BY address HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
UNION ALL
SELECT 'locations' AS table_name, (SELECT count(*) FROM locations) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS distinct_rows, (SELECT count(*) FROM locations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM locations)) AS repeated, CAST((SELECT count(*) FROM (SELECT location FROM (SELECT DISTINCT * FROM locations) GROUP BY location HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
