WITH known AS (
  SELECT productid, regexp_replace(upper(regexp_replace(productid, '^\s+|\s+$', '', 'g')), '^0+', '') AS alike
  FROM (SELECT DISTINCT productid FROM products WHERE productid IS NOT NULL)
), unknown AS (
  SELECT productId, regexp_replace(upper(regexp_replace(productId, '^\s+|\s+$', '', 'g')), '^0+', '') AS alike,
         count(*) AS saleRows, sum(CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END) AS netSales
  FROM sale_records WHERE productId IS NOT NULL AND productId NOT IN (SELECT productid FROM known)
  GROUP BY productId
)
SELECT u.productId, u.saleRows, u.netSales, count(k.productid) AS candidates,
       CASE WHEN count(k.productid) = 1 THEN min(k.productid) END AS proposedId
FROM unknown u LEFT JOIN known k ON k.alike = u.alike
GROUP BY u.productId, u.saleRows, u.netSales
