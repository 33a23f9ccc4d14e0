, per_product AS (
  SELECT productId, sum(net0) AS net FROM matched GROUP BY productId
), products_net AS (
  SELECT p.productid AS productId, round(coalesce(n.net, 0.0), 2) AS netSales
  FROM (SELECT DISTINCT productid FROM products WHERE productid IS NOT NULL) p
  LEFT JOIN per_product n ON n.productId = p.productid
), shared AS (
  SELECT productId, netSales,
         coalesce((SELECT sum(b.netSales) FROM products_net b WHERE b.netSales > 0 AND b.netSales > a.netSales), 0.0)
           / nullif((SELECT sum(netSales) FROM products_net WHERE netSales > 0), 0) AS shareAbove
  FROM products_net a
)
SELECT productId, netSales, shareAbove,
       CASE WHEN shareAbove < 0.8 THEN 'A' WHEN shareAbove < 0.95 THEN 'B' ELSE 'C' END AS class
FROM shared
