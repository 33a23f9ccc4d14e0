SELECT 'calendar_days' AS table_name, CAST(datekey AS VARCHAR) AS key_value, sum(n) AS rows, count(*) AS variants
FROM (SELECT *, count(*) AS n FROM calendar_days WHERE datekey IS NOT NULL GROUP BY ALL)
GROUP BY datekey HAVING sum(n) >= 2
UNION ALL
SELECT 'products', productid, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM products WHERE productid IS NOT NULL GROUP BY ALL)
GROUP BY productid HAVING sum(n) >= 2
UNION ALL
SELECT 'stores', CAST(storeid AS VARCHAR), sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM stores WHERE storeid IS NOT NULL GROUP BY ALL)
GROUP BY storeid HAVING sum(n) >= 2
