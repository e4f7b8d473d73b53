-- Gateways per place, with online and per-mode counts.
SELECT l.short_country, l.short_state, l.short_city, count(*) AS gateways,
       count(*) FILTER (WHERE s.online = 'online') AS online,
       count(*) FILTER (WHERE g.mode = 'full') AS "full",
       count(*) FILTER (WHERE g.mode = 'light') AS light,
       count(*) FILTER (WHERE g.mode = 'dataonly') AS dataonly
FROM gateway_inventory g
LEFT JOIN locations l ON l.location = g.location
LEFT JOIN gateway_status s ON s.address = g.address
GROUP BY 1, 2, 3
